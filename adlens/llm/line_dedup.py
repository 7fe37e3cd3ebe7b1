"""Removes lines that an earlier document, or an earlier place of the same one, already has.

Equal lines are found by hash. Lines that differ by one word, replaced, added or left out, are found by a
deletion-neighbourhood join: each line emits a key for every variant with one word deleted, and lines that share a
variant are candidates whose word edit distance is then verified. Only lines that share half of their words, in place,
with another line emit variants; lines one edit apart always do.

All work is DataFrame expressions. Joins run on hashes, so texts move twice: to read candidate lines and to cut them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.storage import may_hold, shared_folder

#: Shorter lines only go if an equal one came before: a single word would be too much of them.
NEAR_WORDS = 10
PLACE = "struct(doc_id, row_key, line_no)"


def _lines(docs: DataFrame) -> DataFrame:
    lines = docs.select("doc_id", "row_key", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.withColumn("line", F.expr("btrim(line, ' \\t\\r')"))


def _half_keys() -> list[Column]:
    """Keys of the halves that a line shares with any line one edit apart, of its own length or one word longer.

    The first two are for first halves, the other two for last halves; null where the longer line must have too few words.
    """
    keys = []
    for side, words in ((1, "cast(floor(({base}) / 2) as int)"), (2, "cast(-ceil(({base}) / 2) as int)")):
        for number, base in enumerate(("n_words", "n_words - 1")):
            half = f"substring_index(line, ' ', {words.format(base=base)})"
            keys.append(F.expr(f"if({base} >= {NEAR_WORDS - 1}, xxhash64({base}, {side}, {half}), null)").alias(f"half_{side}{number}"))
    return keys


def _variants(lines: DataFrame) -> DataFrame:
    """(key, kind, word_no) for each line whole (0), with each word left out (1), and with each word open (2).

    Keys are sums of word-and-position hashes, so running sums give every variant in one pass over the words. A word
    behind the one left out counts at the position before its own. A line that shares only one half with others differs in
    the other half, so just the words there are left out.
    """
    words = lines.repartition("line_id").select("line_id", "place", "first_shared", "last_shared", F.posexplode(F.split("line", " ")).alias("word_no", "word"))
    for name, at in (("own", "word_no"), ("moved", "word_no - 1")):
        words = words.withColumn(name, F.expr(f"xxhash64(word, {at})"))
    halves = [(f"{name}_{part}", F.expr(f"shiftrightunsigned({name}, 32)" if part == "high" else f"{name} & 4294967295L")) for name in ("own", "moved") for part in ("high", "low")]
    words = words.select("line_id", "place", "first_shared", "last_shared", "word_no", *[h.alias(name) for name, h in halves])
    line, before = Window.partitionBy("line_id"), Window.partitionBy("line_id").orderBy("word_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = [F.count("*").over(line).alias("n_words")]
    for part in ("high", "low"):
        sums += [F.sum(f"own_{part}").over(line).alias(f"all_{part}"), F.sum(f"own_{part}").over(before).alias(f"own_so_far_{part}"), (F.sum(f"moved_{part}").over(line) - F.sum(f"moved_{part}").over(before)).alias(f"moved_after_{part}")]
    summed = words.select("*", *sums)
    whole = "struct(0 as kind, xxhash64(n_words, -1, all_high, all_low) as key)"
    without = "struct(1 as kind, xxhash64(n_words - 1, -1, own_so_far_high - own_high + moved_after_high, own_so_far_low - own_low + moved_after_low) as key)"
    opened = "struct(2 as kind, xxhash64(n_words, word_no, all_high - own_high, all_low - own_low) as key)"
    differs = "(first_shared and word_no >= floor((n_words - 1) / 2)) or (last_shared and word_no < n_words - ceil((n_words - 1) / 2))"
    listed = F.expr(f"concat(if(word_no = 0, array({whole}), array()), if({differs}, array({without}, {opened}), array()))")
    variants = summed.select("line_id", "place", "word_no", F.explode(listed).alias("v"))
    return variants.select("line_id", "place", "word_no", "v.kind", "v.key")


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose `key` some row of another line has too. Few do, and a bitmap keeps most others out of the join."""
    both = rows.groupBy(key).agg(F.min("line_id").alias("a"), F.max("line_id").alias("b")).where("a <> b").select(key).checkpoint()
    return rows.where(may_hold(both, key, 1 << 18)).join(both, key, "left_semi").checkpoint()


def near_repeats(lines: DataFrame) -> DataFrame:
    """line_id of each of the distinct `lines` of at least `NEAR_WORDS` words that an earlier one equals but for one word.

    They have line_id, place, line, and whether other lines share their first and last half.
    """
    variants = _shared(_variants(lines), "key")
    firsts = variants.groupBy("key").agg(F.min(F.when(F.col("kind") != 1, F.col("place"))).alias("whole"), F.min(F.when(F.col("kind") != 0, F.col("place"))).alias("less"))
    partner = F.when(F.col("kind") == 1, F.col("whole")).otherwise(F.col("less"))
    found = variants.join(firsts, "key").withColumn("partner", partner).where("partner < place")
    found = found.groupBy("line_id").agg(F.min(F.struct("partner", "kind", "word_no")).alias("m")).select("line_id", "m.*")
    others = lines.select(F.col("place").alias("partner"), F.split("line", " ").alias("theirs"))
    pairs = found.join(lines.select("line_id", F.split("line", " ").alias("ours")), "line_id").join(others, "partner")
    return pairs.where((F.size("ours") >= NEAR_WORDS) & _one_edit()).select("line_id")


def _one_edit() -> Column:
    """Whether the word lists ours and theirs are at most one edit apart: the longer or either without one word agree."""
    ours, theirs = F.size("ours"), F.size("theirs")
    length = F.least(ours, theirs)
    same = F.expr("array_position(zip_with(slice(ours, 1, least(size(ours), size(theirs))), slice(theirs, 1, least(size(ours), size(theirs))), (a, b) -> a = b), false)").cast("int")
    start = F.when(same == 0, length + 1).otherwise(same)  # place of the first difference
    rest_ours = F.slice("ours", start + F.when(ours >= theirs, 1).otherwise(0), F.greatest(ours, F.lit(1)))
    rest_theirs = F.slice("theirs", start + F.when(theirs >= ours, 1).otherwise(0), F.greatest(theirs, F.lit(1)))
    return (F.abs(ours - theirs) <= 1) & (rest_ours == rest_theirs)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The rows of `docs` with every repeated line cut from `text`, and n_dropped, the number of lines cut.

    Documents are in order of doc_id, nulls first. A line goes if an earlier line equals it, or if it has at least ten
    words and an earlier one is one word edit away. White space around a line doesn't count; blank lines stay. Null and
    empty texts pass through. Rows that agree in doc_id and text count as one document. A column named n_dropped is
    replaced; others may have any name.
    """
    shared_folder(docs.sparkSession)
    docs = docs.drop("n_dropped")
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    n_words = F.expr("length(line) - length(replace(line, ' ', '')) + 1")
    lines = _lines(keyed).select("doc_id", "row_key", "line_no", F.when(F.col("line") != "", F.xxhash64("line")).alias("line_id"), n_words.alias("n_words"), "line")
    written, halves = lines.where("line_id is not null"), ["half_10", "half_11", "half_20", "half_21"]
    firsts = written.select("doc_id", "row_key", "line_no", "line_id", *_half_keys()).groupBy("line_id").agg(F.expr(f"min({PLACE})").alias("place"), *[F.first(h).alias(h) for h in halves]).checkpoint()
    listed = firsts.select("line_id", F.posexplode(F.array(*halves)).alias("number", "half")).where("half is not null")
    sides = _shared(listed, "half").groupBy("line_id").agg(F.max(F.col("number") < 2).alias("first_shared"), F.max(F.col("number") >= 2).alias("last_shared"))
    likely = firsts.select("line_id", "place").join(sides, "line_id").select("place.row_key", F.struct("place.line_no", "line_id", "place", "first_shared", "last_shared").alias("c")).checkpoint()
    texts = keyed.where(may_hold(likely.select("row_key"), "row_key")).join(likely.groupBy("row_key").agg(F.collect_list("c").alias("chosen")), "row_key")
    chosen = texts.select(F.split("text", "\n").alias("parts"), F.explode("chosen").alias("c")).select("c.line_id", "c.place", "c.first_shared", "c.last_shared", F.expr("btrim(parts[c.line_no], ' \\t\\r')").alias("line"))
    near = near_repeats(chosen.dropDuplicates(["line_id"]).checkpoint()).withColumn("near", F.lit(True))

    marks = written.join(firsts.select("line_id", "place").join(near, "line_id", "left"), "line_id")
    marks = marks.select("row_key", "line_no", F.expr(f"near is not null or place < {PLACE}").alias("gone"))
    marks = marks.unionByName(lines.where("line_id is null").select("row_key", "line_no", F.lit(False).alias("gone")))
    cuts = marks.groupBy("row_key").agg(F.array_sort(F.collect_set(F.struct("line_no", "gone"))).alias("cuts"), F.max("gone").alias("any")).where("any").select("row_key", "cuts").checkpoint()
    left = F.expr("array_join(filter(split(text, '\n'), (x, i) -> not cuts[i].gone), '\n')")
    others = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("own"), "text", F.xxhash64("doc_id", "text").alias("row_key"))
    touched = may_hold(cuts.select("row_key"), "row_key")
    joined = rows.where(touched).join(cuts, "row_key", "left").unionByName(rows.where(~touched), allowMissingColumns=True)
    text = F.when(F.col("cuts").isNull(), F.col("text")).otherwise(left).alias("text")
    names = [text if c == "text" else F.col(f"own.`{c}`") for c in docs.columns]
    return joined.select(*names, F.coalesce(F.expr("size(filter(cuts, x -> x.gone))"), F.lit(0)).alias("n_dropped"))
