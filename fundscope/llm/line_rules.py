"""Quality rules: lines that many documents of a host repeat, and documents with little else.

A line (lower-cased, trimmed) is boilerplate if it stands in more documents of its host than the limit
allows. Short lines, which unrelated texts share by chance, must also stand in a share of the host's
documents. Documents are told apart by the lines that few others hold. Copies have hardly any and count
once, so they don't turn their text into boilerplate. Boilerplate lines are removed; a document that keeps too small a
share of its text is rejected. Only built-in functions run; what is shuffled are hashes, not texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.llm.shared import materialise, read_table, words

MAX_DOCUMENTS = 20
MAX_SHARE = 0.0005
# In characters. Longer lines aren't shared by chance; every line of over 50 words is longer.
SHORT_LINE = 100
# A document with a smaller share of lines of its own is a copy.
MIN_OWN_SHARE = 0.1
MIN_SHARE_LEFT = 0.3
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# A line break with the white space around it.
_LINE_BREAK = r"[\x20\x09\x0B-\x0D]*\n[\x20\x09\x0B-\x0D]*"


def _row_key(doc_id: str, text: str, host: str) -> Column:
    """Names a row together with its id; equal rows share it."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")), F.col(host), F.col(doc_id).isNull())


def _document_lines(docs: DataFrame, doc_id: str, text: str, host: str) -> DataFrame:
    """One row per document: id, row key, host, and (hash, length) of its lines in order."""
    split = docs.select(
        F.col(doc_id).alias("id"), _row_key(doc_id, text, host).alias("key"), F.coalesce(F.col(host), F.lit("")).alias("host"),
        F.split(F.trim(F.lower(F.col(text)), F.lit(" \t\x0b\x0c\r")), _LINE_BREAK).alias("lines"))
    return split.select("id", "key", "host", F.expr("transform(lines, l -> struct(xxhash64(l) AS line, length(l) AS size))").alias("lines"))


def _common_lines(docs: DataFrame, doc_id: str, text: str, host: str, max_documents: int) -> DataFrame:
    """One row per document with lines that over ``max_documents`` documents of its host hold, copies included.

    id, row key, host, ``hits`` (place, line, size of each such line), and ``told_by``, which tells the document from
    others: the hash of its other lines or, in copies, which have hardly any, of their longest common line.
    """
    lines = _document_lines(docs, doc_id, text, host)
    distinct = lines.select("host", F.explode(F.array_distinct("lines")).alias("l")).where("l.size > 0")
    common = materialise(distinct.groupBy("host", "l.line").agg(F.count("*").alias("rows"))
                         .where(F.col("rows") > max_documents).select("host", "line"), "common-lines")
    # A set's hash is the XOR of its lines' hashes, so the other lines' hash follows from that of all and of the common ones.
    total = "aggregate(array_distinct({0}), struct(0L AS hash, 0L AS size), (a, l) -> struct(a.hash ^ l.line AS hash, a.size + l.size AS size))"
    summed = lines.withColumn("all", F.expr(total.format("filter(lines, l -> l.size > 0)")))
    placed = summed.select("id", "key", "host", "all", F.posexplode("lines").alias("place", "l")).where("l.size > 0").select(
        "id", "key", "host", "all", "place", "l.line", "l.size")
    hits = placed.join(common, ["host", "line"]).groupBy("id", "key", "host").agg(
        F.first("all").alias("all"), F.collect_set(F.struct("place", "line", "size")).alias("hits"))
    hits = hits.withColumn("shared", F.expr(total.format("transform(hits, h -> struct(h.line, h.size))")))
    told_by = (f"if(all.size - shared.size >= {MIN_OWN_SHARE} * all.size, all.hash ^ shared.hash, "
               "array_max(transform(hits, h -> struct(h.size, h.line))).line)")
    return materialise(hits.select("id", "key", "host", "hits", F.expr(told_by).alias("told_by")), "line-hits")


def _frequent(common: DataFrame, docs: DataFrame, host: str, max_documents: int, max_share: float) -> DataFrame:
    lines = common.select("host", "told_by", F.explode("hits").alias("h")).select("host", "told_by", "h.line", "h.size")
    # A very common line is dealt by its documents first, so that no task gathers them all.
    told_apart = lines.groupBy("host", "line", "told_by").agg(F.max("size").alias("size"))
    counted = told_apart.groupBy("host", "line").agg(
        F.count("told_by").alias("documents"), F.max("size").alias("size")).where(F.col("documents") > max_documents)
    sizes = docs.groupBy(F.coalesce(F.col(host), F.lit("")).alias("host")).agg(F.count("*").alias("all"))
    return materialise(counted.join(sizes, "host")
                       .where((F.col("size") > SHORT_LINE) | (F.col("documents") > max_share * F.col("all")))
                       .select("host", "line"), "lines")


def frequent_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source",
                   max_documents: int = MAX_DOCUMENTS, max_share: float = MAX_SHARE) -> DataFrame:
    """(host, line) of the lines in over ``max_documents`` documents; short ones also in over ``max_share`` of the host's."""
    return _frequent(_common_lines(docs, doc_id, text, host, max_documents), docs, host, max_documents, max_share)


def line_removals(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source",
                  max_documents: int = MAX_DOCUMENTS, max_share: float = MAX_SHARE) -> DataFrame:
    """(id, key, places, removed_chars) of the documents that hold boilerplate lines."""
    common = _common_lines(docs, doc_id, text, host, max_documents)
    frequent = _frequent(common, docs, host, max_documents, max_share)
    lines = common.select("id", "key", "host", F.explode("hits").alias("h")).select("id", "key", "host", "h.place", "h.line", "h.size")
    found = lines.join(frequent, ["host", "line"]).groupBy("id", "key").agg(F.collect_set(F.struct("place", "size")).alias("hits"))
    return found.select("id", "key", F.col("hits.place").alias("places"),
                        F.expr("aggregate(hits.size, 0L, (a, x) -> a + x)").alias("removed_chars"))


def _let(name: str, value: str, body: str) -> str:
    """SQL of ``body`` with ``name`` standing for ``value``, which is computed once wherever the planner moves it."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


_REPEATED_WORDS = _let("hashes", "transform(_words, w -> xxhash64(w))", _let(
    "windows", "CASE WHEN size(hashes) >= 5 THEN transform(sequence(0, size(hashes) - 5), i -> "
    "xxhash64(hashes[i], hashes[i + 1], hashes[i + 2], hashes[i + 3], hashes[i + 4])) ELSE array() END",
    "CASE WHEN size(array_distinct(windows)) = size(windows) THEN 0 ELSE " + _let(
        "sorted", "sort_array(transform(windows, (h, i) -> struct(h AS h, i AS i)))", _let(
            "places", "sort_array(transform(filter(sorted, (e, k) -> get(sorted, k - 1).h <=> e.h OR get(sorted, k + 1).h <=> e.h), e -> e.i))",
            "5 + aggregate(zip_with(slice(places, 2, size(places)), slice(places, 1, size(places) - 1), (b, a) -> least(5, b - a)), "
            "0, (n, x) -> n + x)")) + " END"))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed, which replace columns of these names.

    A word is text between ASCII white space; a null text has none. ``n_dup_lines`` counts lines with a
    word that equal an earlier line, ``n_repeat_words`` the words in five-word windows that occur twice
    or more. ``base_failed``: under ten words, or over 20% of them in such windows.
    """
    own = [c for c in docs.columns if c not in MEASURES]
    split = docs.withColumns({
        "_words": words(F.col(text)),
        "_lines": F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda l: l.rlike(r"[^\x20\x09-\x0D]"))})
    symbols = F.length(text) - F.length(F.regexp_replace(F.col(text), r"[#*$%&|<>]+", ""))
    return split.select(
        *own, F.size("_words").cast("long").alias("n_words"), F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.coalesce(symbols, F.lit(0)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.expr(_REPEATED_WORDS).cast("long").alias("n_repeat_words")).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))


def _judged(docs: DataFrame, doc_id: str, text: str, host: str, min_share_left: float, limits: dict[str, float]) -> DataFrame:
    """Measures, boilerplate places and verdict of every row, as a written table without texts."""
    removals = line_removals(docs, doc_id, text, host, **limits)
    measured = text_measures(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), _row_key(doc_id, text, host).alias("row_key")))
    measured = measured.withColumn("size", F.length("text")).drop("text")
    joined = measured.join(removals, (measured.row_key == removals.key) & measured.doc_id.eqNullSafe(removals.id), "left")
    removed = F.coalesce("removed_chars", F.lit(0))
    kept = ~F.col("base_failed") & (F.col("size") - removed >= min_share_left * F.col("size"))
    return materialise(joined.select(*measured.columns, "places", removed.alias("removed_chars"), kept.alias("kept")), "verdicts")


def judge_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source",
                    min_share_left: float = MIN_SHARE_LEFT, **limits: float) -> DataFrame:
    """One row per row of ``docs``: doc_id, the text's measures, ``kept`` and removed_chars.

    Documents without text fail the basic rules. Rows with a null host form one host, rows with a null
    id are judged like any other, and repeated rows get equal verdicts.
    """
    return _judged(docs, doc_id, text, host, min_share_left, limits).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_chars")


def clean_documents(docs: DataFrame, min_share_left: float = MIN_SHARE_LEFT, **limits: float) -> DataFrame:
    """The documents that pass, in the columns of ``docs``, their boilerplate lines removed.

    ``docs`` has doc_id, text and source; ``n_chars``, if there, follows the new text.
    """
    passed = (_judged(docs, "doc_id", "text", "source", min_share_left, limits).where("kept")
              .select(F.col("doc_id").alias("_id"), F.col("row_key").alias("_key"), F.col("places").alias("_places"))
              .dropDuplicates(["_id", "_key"]))
    keyed = docs.withColumn("_row_key", _row_key("doc_id", "text", "source"))
    kept = keyed.join(passed, (keyed._row_key == passed._key) & keyed.doc_id.eqNullSafe(passed._id))
    left = F.expr("CASE WHEN _places IS NULL THEN text ELSE "
                  r"array_join(filter(split(text, '\n'), (l, i) -> NOT array_contains(_places, i)), '\n') END")
    cleaned = kept.withColumn("text", left)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def line_frequency_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures and verdict of every document."""
    return judge_documents(read_table(spark, tables_dir, "documents"))
