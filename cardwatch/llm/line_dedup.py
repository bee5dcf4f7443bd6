"""Removal of passages that repeat earlier text, line by line.

A line here ends at a line break, full stop or comma, so that passages inside long paragraphs are found too. From every
line on, the shortest run of lines that is long enough to delete is a window, and the line with the smallest hash in it is
its mark. Equal windows have equal marks, so every passage that is long enough shares a mark with its other copies, and one
row per mark stands for all windows around it. Where a mark stands more than once, it is extended to the windows that
reach from it to both sides, and each is looked up at its first place in the corpus. Later ones are deleted, and longer
passages go as overlapping windows. The first copy of every line stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.tables import saved

#: Cuts a text behind each line end; the parts join to the same text.
BEHIND_LINE = r"(?<=[.,\n])"
#: Longer texts are searched in blocks of at least so many characters, which bounds time and memory for each.
BLOCK = 8_000
#: Shorter lines, in bytes, are marks only where a window has no other, since many texts share them.
SHORT_LINE = 16


def _blocks(docs: DataFrame, min_chars: int) -> DataFrame:
    """(order, row, first, own, t): texts in blocks that end behind a line, with all line ends written as line breaks.

    `first` is the number of lines before the block and `own` that of its lines. After these, t goes on for long enough to
    complete the windows that begin in them.
    """
    size = max(BLOCK, min_chars)
    parts = docs.select("order", "row", F.expr("replace(replace(text, '.', '\n'), ',', '\n')").alias("t")).select("order", "row", F.expr(
        rf"IF(char_length(t) <= {size}, array(t), regexp_extract_all(t, r'\G(?s:.{{1,{size}}})[^\n]*\n?', 0))").alias("parts"))
    counted = parts.withColumn("counts", F.expr("transform(parts, p -> 1 + octet_length(p) - octet_length(replace(p, '\n', '')))"))
    return counted.select("order", "row", F.inline_outer(F.expr(rf"""transform(parts, (p, k) -> struct(
        aggregate(slice(counts, 1, k), 0, (n, c) -> n + c - 1) AS first,
        IF(k + 1 < size(parts), counts[k] - 1, counts[k]) AS own,
        IF(k + 1 < size(parts), concat(p, regexp_extract(parts[k + 1], r'^(?s:.{{0,{min_chars}}})[^\n]*\n?', 0)), p) AS t))""")))


def marks(docs: DataFrame, min_chars: int) -> DataFrame:
    """(order, row, mark, from, keys, sizes): the marks of each text, with the hashes and numbers of lines of the
    windows that chose them. These begin at the lines `from`, `from` + 1 and so on.

    A window's last line end counts but is not part of what is hashed, nor are spaces before it, so that a passage is the same
    at the start of a text and behind other sentences.
    """
    # Each match looks ahead over a window and moves on by one line.
    window = rf"\G *+(?=((?s:.{{{max(0, min_chars - 1)}}})(?:(?=\n)|[^\n]+)))[^\n]*\n?"
    found = _blocks(docs, min_chars).select("order", "row", "first", F.expr(f"slice(regexp_extract_all(t, r'{window}', 1), 1, own)").alias("windows"))
    chosen = found.select(
        "order", "row", "first", F.expr("transform(windows, w -> xxhash64(w))").alias("keys"),
        F.expr("transform(windows, w -> 1 + octet_length(w) - octet_length(replace(w, '\n', '')))").alias("sizes"),
        F.expr(f"""transform(windows, w -> array_min(transform(split(w, '\n'), line ->
            IF(octet_length(line) < {SHORT_LINE}, 1, -1) * shiftrightunsigned(xxhash64(ltrim(line)), 1))))""").alias("marks"))
    chosen = chosen.withColumn("starts", F.expr("filter(transform(marks, (m, i) -> i), i -> i = 0 OR marks[i] != marks[i - 1])"))
    # Spark would filter by the size of the array that inline() takes, and make it twice for that.
    return chosen.select("order", "row", F.inline_outer(F.expr("""transform(starts, (s, k) -> struct(marks[s] AS mark, first + s AS from,
        slice(keys, s + 1, coalesce(get(starts, k + 1), size(marks)) - s) AS keys,
        slice(sizes, s + 1, coalesce(get(starts, k + 1), size(marks)) - s) AS sizes))"""))).where("mark IS NOT NULL")


def repeated_runs(docs: DataFrame, min_chars: int) -> DataFrame:
    """(row, runs) for rows with later copies: runs are (first line, line after the last), from 0, in order and apart."""
    places = saved(marks(docs, min_chars), "line-marks")
    # Copies within one text may share a single row.
    shared = (places.groupBy("mark").agg(F.count("*").alias("n"), F.max(F.expr("size(array_distinct(keys)) < size(keys)")).alias("twice"))
              .where("n > 1 OR twice").select("mark"))
    # A window like the one just before it goes in any case, so that a line repeated very often is not looked up each time.
    windows = saved(places.join(shared, "mark").select("mark", "order", "row", F.inline(F.expr("""transform(keys, (key, i) -> struct(
        key, from + i AS from, from + i + sizes[i] AS to, i > 0 AND keys[i - 1] = key AS again))"""))), "line-windows")
    looked_up, place = windows.where("NOT again"), F.struct("order", "row", "from")
    # Different windows with one hash would also have to share their marks to be taken for copies.
    first = looked_up.groupBy("mark", "key").agg(F.min(place).alias("place"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = looked_up.join(first, ["mark", "key"]).where(place > F.col("place")).select("row", "from", "to")
    runs = (later.unionByName(windows.where("again").select("row", "from", "to"))
            .groupBy("row").agg(F.sort_array(F.collect_set(F.struct("from", "to"))).alias("runs")))
    # No run ends before an earlier one does, so runs that touch are joined by their first start and last end.
    return runs.select("row", F.expr("""zip_with(filter(runs, (run, i) -> i = 0 OR run.from > runs[i - 1].to),
        filter(runs, (run, i) -> i + 1 = size(runs) OR runs[i + 1].from > run.to), (a, b) -> struct(a.from, b.to))""").alias("runs"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 150, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows and columns of docs, with every run of lines that stands earlier in the corpus and is at least
    `min_chars` long, deleted from `text`. Line ends count but are all taken as equal; spaces before the run do not count.

    Earlier means in a row with a smaller key, or further up in the same text; null keys come first. Rows equal in
    key and text count as one and stay equal. Null texts stay null, and a text that is wholly repeated becomes empty.
    Very long texts are searched in blocks, with the same result.
    """
    names = docs.columns
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("doc"))
    rows = rows.withColumn("row", F.xxhash64(F.col("doc")[key], F.col("doc")[text]))
    texts = docs.select(F.xxhash64(key, text).alias("row"), F.coalesce(F.col(key).cast("long"), F.lit(-2**63)).alias("order"),
                        F.col(text).alias("text"))
    runs = repeated_runs(texts.where("text != ''"), min_chars)
    whole = F.col("doc")[text]
    both = rows.join(runs.hint("shuffle_hash"), "row", "left").withColumn("lines", F.when(F.col("runs").isNotNull(), F.split(whole, BEHIND_LINE, -1)))
    # What stays lies between each run's end and the next one's start.
    kept = F.expr("""array_join(flatten(transform(sequence(0, size(runs)), i -> slice(lines, coalesce(get(runs, i - 1).to, 0) + 1,
        greatest(0, coalesce(get(runs, i).from, size(lines)) - coalesce(get(runs, i - 1).to, 0))))), '')""")
    new = F.when(F.col("runs").isNull(), whole).otherwise(kept)
    return both.select(*(new.alias(c) if c == text else F.col("doc")[c].alias(c) for c in names))
