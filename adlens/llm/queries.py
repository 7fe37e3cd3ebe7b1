"""The operators of this subpackage applied to the tables of a corpus folder.

Each function takes (spark, folder), reads `<folder>/<table>.parquet` with Spark and returns one row per document, piece
or search hit. Texts, spans and files that an operator makes are condensed here to counts and checksums.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlens.llm import hash_search, html_text, jaccard_join, line_dedup, packing, pieces, pivot_search, secrets, token_files, toxicity, url_filter
from adlens.llm.storage import shared_folder
from adlens.llm.tokens import default_tokenizer

TOXIC_FROM = 0.7
#: Sites and sections that the corpus takes or leaves whatever their pages look like.
URL_RULES = [
    url_filter.Rule("allow", "com/"),
    url_filter.Rule("block", "example.com/en/"),
    url_filter.Rule("allow", "www.example.com/en/"),
    url_filter.Rule("block", "net/es/"),
    url_filter.Rule("block", "net/fr/"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """A third of all documents, by a checksum of doc_id, whose labels no model sees."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts of the basic kinds, their checksum, and all spans as kind:start:end."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    found = secrets.find_secrets(table(spark, folder, "documents"))
    basic = secrets.KINDS[:secrets.BASE_KINDS]
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in basic]
    return found.select("doc_id", *counts, F.sha2(listed(of(*basic)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of at most 4,096 token ids, each with its place in a training sequence."""
    return packing.packed_documents(table(spark, folder, "documents"), default_tokenizer())


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document by a model that never saw the labels of the held-out third."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train(docs, table(spark, folder, "labels").where(~held_out()))
    return toxicity.score_documents(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), F.size("sentences").alias("n_flagged_sentences"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token ids of all documents to compressed files and reports what the files hold for each document."""
    path = f"{shared_folder(spark)}/token-ids-{uuid.uuid4().hex}"
    token_files.write_token_files(table(spark, folder, "documents"), path, default_tokenizer())
    before = F.coalesce(F.sum("total").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = spark.read.parquet(path).select("block", F.col("n_tokens").alias("total")).select("block", before.alias("before"))
    read = token_files.read_token_files(spark, path).select("doc_id", "block", "place", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    earlier = F.coalesce(F.sum("n_tokens").over(Window.partitionBy("block").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return read.withColumn("earlier", earlier).join(blocks, "block").select("doc_id", (F.col("before") + F.col("earlier")).alias("start"), "n_tokens", "ids_crc32")


def exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest integer inner products of every twentieth embedding, scaled by 64 and rounded down, with all others."""
    scaled = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("double"))
    finite = F.expr("not exists(embedding, x -> x is null or isnan(x) or abs(x) = float('infinity'))")
    rows = table(spark, folder, "embeddings").where(finite).select("vec_id", scaled.alias("vector"))
    return pivot_search.exact_top_k(rows, rows.where("vec_id % 20 = 0"), 20).withColumn("score", F.col("score").cast("long"))


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth embedding, by inner product."""
    rows = table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return hash_search.approximate_top_k(rows, rows.where("vec_id % 20 = 0"), 20)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the number of its shingles and the group of similar documents that it belongs to."""
    return jaccard_join.jaccard_components(table(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that an earlier one has."""
    return line_dedup.drop_repeated_lines(table(spark, folder, "documents")).select("doc_id", "text", "n_dropped")


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each web page as plain text with its layout."""
    return html_text.extract_text(table(spark, folder, "pages")).select("page_id", "url", "text")


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of each document: how many, their checksum, and whether decoding them gives the text again."""
    model = pieces.default_model()
    rows = pieces.decode_pieces(pieces.encode_pieces(table(spark, folder, "documents").select("doc_id", "text"), model), model)
    same = F.coalesce("text", F.lit("")) == F.col("decoded")
    return rows.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), F.xxhash64("piece_ids").alias("ids_hash"), same.alias("round_trip"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each web page's url may enter the corpus, with the rule or path template that decides."""
    return url_filter.judge_urls(table(spark, folder, "pages").select("page_id", "url"), URL_RULES).select("page_id", "host", "path", "rule", "verdict", "template", "purity")
