"""Detect the licence of every file in a directory tree, using only built-in Spark functions.

Notices are matched to templates by the cosine similarity of sparse TF-IDF vectors. A file without its own notice
inherits from the licence file in the nearest ancestor directory that has one.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    inline,
    isnull,
    length,
    lit,
    log,
    lower,
    max_by,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from kerbside.llm.license_notices import FALLBACK_LICENSES, standard_notices
from kerbside.operators.salting import SaltPlan, salted_join
from kerbside.sources.scratch import spool

LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[sc]e|copying)(-[\w.\-]+|\.(txt|md|rst|lesser))?$"
)
# Inherited from a licence file that matches no template. It still overrides licences in ancestor directories.
UNRECOGNISED_LICENSE = "NOASSERTION"
# A plain-text notice may span paragraphs, so lines with these keywords are also matched as one passage, across gaps
# of up to HEADER_GAP_LINES lines. This only adds candidates: text without any keyword can still match.
HEADER_KEYWORD_PATTERN = r"(?:licen|copyright|rights reserved|permission|redistribut|warrant|public domain|cc by)"
HEADER_GAP_LINES = 4
# A line without words, such as a blank line or a bare comment marker, ends a paragraph.
PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\d\n]*+\n"
COMMENT_BLOCK_PATTERN = r'(?s)/\*.*?(?:\*/|\z)|<!--.*?(?:-->|\z)|""".*?(?:"""|\z)|(?<![^\n])(?:[ \t]*+(?://|--|[#;%*!])[^\n]*+\n?)++'
# Avoids false positives on single words in prose that are spelt like a licence, such as the German sentence "Mit."
SINGLE_WORD_PATTERN = (
    rf"\A[^\p{{L}}\d]*+(?!\p{{L}}*?{HEADER_KEYWORD_PATTERN})\p{{L}}*+[^\p{{L}}\d]*+\z"
)
# Fraction of files sampled to estimate term frequencies. Affects performance only.
PREFILTER_SAMPLE_FRACTION = 0.01
MIN_COSINE = 0.55
MAX_BROADCAST_POSTINGS = 500_000


def standard_templates(spark: SparkSession) -> DataFrame:
    notices = (
        struct(lit(name).alias("license"), lit(text).alias("text"))
        for name, text in standard_notices()
    )
    return spark.range(1, numPartitions=1).select(inline(array(*notices)))


def scan_licenses(
    files: DataFrame, templates: DataFrame, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Detect the ``license`` of each ``(doc_id, path, text)`` row, using ``templates`` of ``(license, text)``.

    ``origin`` is ``header``, ``license_file`` or ``inherited``, ``stated_in`` is the id of the file with the notice
    and ``cosine`` is its similarity score; all are null if no licence applies. The best match wins, with ties broken
    by licence name. A file with null or empty text can only inherit a licence, and one with a null path cannot
    inherit. Rows with the same id and path get the same result, even if the id is null. Other columns are ignored.
    """
    keyed = files.select(
        "doc_id",
        "path",
        xxhash64("doc_id", "path").alias("file"),
        lower("text").alias("text"),
    )
    weights, n_templates = _compute_template_weights(templates)
    prefilter_pattern = _build_prefilter_pattern(
        _select_prefilter_terms(weights, templates, keyed, min_cosine)
    )
    passage_text = explode(
        _extract_candidate_passages(col("text"), _is_license_file())
    ).alias("text")
    passages = spool(
        keyed.filter(_matches_prefilter(prefilter_pattern))
        .select("doc_id", "file", passage_text)
        .filter(_matches_prefilter(prefilter_pattern))
        .withColumn("passage", xxhash64("text"))
    )
    matches = _match(passages.select("passage", "text"), weights, n_templates).filter(
        col("cosine") >= min_cosine
    )
    best_match = F.min(_license_match(col("license"), col("cosine"))).alias("own")
    direct_matches = (
        salted_join(passages, spool(matches), ["passage"], ["file"])
        .groupBy("file")
        .agg(best_match)
    )

    file_dirs = keyed.select("doc_id", "path", "file", _directory().alias("directory"))
    file_matches = file_dirs.join(spool(direct_matches), "file", "left")
    resolved_match = coalesce("own", "inherited")
    origin = (
        when(isnull("own"), "inherited")
        .when(_is_license_file(), "license_file")
        .otherwise("header")
    )
    return (
        SaltPlan.measure(file_dirs, ["directory"])
        .join(
            file_matches.withColumn("own", _direct_license_match()),
            spool(_resolve_inherited_licenses(file_matches)),
            ["file"],
            "left",
        )
        .select(
            "doc_id",
            "path",
            resolved_match["license"].alias("license"),
            when(resolved_match.isNotNull(), origin).alias("origin"),
            resolved_match["doc_id"].alias("stated_in"),
            (-resolved_match["distance"]).alias("cosine"),
        )
    )


def _is_license_file() -> Column:
    return coalesce(col("path").rlike(LICENSE_FILE_PATTERN), lit(False))


def _directory() -> Column:
    """Return the parent directory with a trailing slash, without empty or ``.`` segments; empty at the root."""
    return regexp_replace("path", r"(?<=^|/)\.?/|[^/]++$", "")


def _license_match(name: Column, cosine: Column) -> Column:
    """Build a match struct that sorts the best match first."""
    priority = (
        when(name == UNRECOGNISED_LICENSE, 2)
        .when(name.isin(*FALLBACK_LICENSES), 1)
        .otherwise(0)
    )
    return struct(
        priority.alias("weakness"),
        (-cosine).alias("distance"),
        name.alias("license"),
        "doc_id",
    )


def _direct_license_match() -> Column:
    return coalesce(
        "own",
        when(
            _is_license_file(),
            _license_match(lit(UNRECOGNISED_LICENSE), lit(None).cast("double")),
        ),
    )


def _normalize_spelling(col_name: str) -> Column:
    return replace(col_name, lit("licence"), lit("license"))


def _select_prefilter_terms(
    weights: DataFrame, templates: DataFrame, files: DataFrame, min_cosine: float
) -> list[str]:
    """Select template terms such that a passage must contain at least one to reach ``min_cosine``.

    Cosine similarity is bounded by the norm of the template's unit vector restricted to the shared terms. Each
    template drops its most frequent terms while their combined norm stays below the threshold, so no match is lost.
    """
    sample_freqs = _compute_term_frequencies(
        files.sample(PREFILTER_SAMPLE_FRACTION, seed=0)
    ).withColumnRenamed("frequency", "seen")
    freq_window = Window.partitionBy("license", "template").orderBy(
        desc("seen"), length("words"), "words"
    )
    prefilter_terms = (
        weights.join(_extract_terms(templates).distinct(), "term")
        .join(sample_freqs, "term", "left")
        .withColumn("reach", sqrt(F.sum(F.pow("unit_weight", 2)).over(freq_window)))
        .filter(col("reach") >= min_cosine - 1e-6)
    )
    return sorted(
        words for (words,) in prefilter_terms.select("words").distinct().collect()
    )


def _build_prefilter_pattern(terms: Sequence[str]) -> str:
    """Build a regex matching the sorted ``terms`` as whole words, with any whitespace or punctuation inside bigrams."""

    # A trie-shaped regex keeps the search about as fast for many terms as for a few.
    def build_trie_pattern(suffixes: Sequence[str], prev_char: str) -> str:
        alternatives = []
        for char, group in groupby(suffixes, lambda suffix: suffix[:1]):
            if char:
                char_pattern = (
                    r"[^\p{L}\d]*+" if char == " " else char.replace(".", r"\.")
                )
                alternatives.append(
                    char_pattern
                    + build_trie_pattern([suffix[1:] for suffix in group], char)
                )
            else:
                alternatives.append(r"(?!\d)" if prev_char.isdigit() else r"(?!\p{L})")
        return (
            alternatives[0]
            if len(alternatives) == 1
            else f"(?:{'|'.join(alternatives)})"
        )

    return r"(?:(?<!\p{L})|(?=\d))" + build_trie_pattern(terms, "") if terms else "(?!)"


def _matches_prefilter(pattern: str) -> Column:
    return _normalize_spelling("text").rlike(pattern)


def _extract_candidate_passages(text: Column, is_license_file: Column) -> Column:
    """Extract sentences within and across lines, paragraphs, comments, headers and the full text of licence files."""
    separators = (
        r"\n|(?<=[.!?]) (?=\p{L})",
        rf"{PARAGRAPH_BREAK_PATTERN}|(?<=[.!?])\s++(?!\d)",
        PARAGRAPH_BREAK_PATTERN,
    )
    prose = F.filter(
        concat(*[split(text, sep) for sep in separators]),
        lambda part: ~part.rlike(SINGLE_WORD_PATTERN),
    )
    header_line = rf"(?=[^\n]*?{HEADER_KEYWORD_PATTERN})[^\n]*+"
    header_pattern = rf"(?<![^\n]){header_line}(?:(?:\n[^\n]*+){{0,{HEADER_GAP_LINES}}}?\n{header_line})*+"
    blocks = [
        regexp_extract_all(text, lit(pattern), 0)
        for pattern in (COMMENT_BLOCK_PATTERN, header_pattern)
    ]
    # A title often has its version on the next line.
    title_pattern = r"\A\s*+[^\n]*+(?:\n[^\n]*+)?"
    text_and_title = when(
        is_license_file, array(text, regexp_extract(text, title_pattern, 0))
    ).otherwise(array())
    return array_distinct(concat(prose, *blocks, text_and_title))


def _extract_terms(texts: DataFrame, *keys: str) -> DataFrame:
    """Extract unigrams and bigrams as ``words``, with their hash as ``term``. A version number is a single token."""
    words = texts.select(
        *keys,
        regexp_extract_all(lower("text"), lit(r"\d++(?:\.\d++)?|\p{L}++"), 0).alias(
            "w"
        ),
    )
    bigrams = "zip_with(w, slice(w, 2, size(w)), (a, b) -> concat(a, ' ', b))"
    return (
        words.select(
            *keys, explode(expr(f"concat(w, array_compact({bigrams}))")).alias("words")
        )
        .withColumn("words", _normalize_spelling("words"))
        .withColumn("term", xxhash64("words"))
    )


def _compute_term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear ``frequency`` of each term."""
    return (
        _extract_terms(texts, *keys)
        .groupBy(*keys, "term")
        .agg((1 + log(count("*"))).alias("frequency"))
    )


def _weight(n_templates: int) -> Column:
    """Return the smoothed TF-IDF weight. Terms found in no template have the highest IDF and lower every score."""
    return col("frequency") * (
        1 + log((1 + n_templates) / (1 + coalesce("n_holders", lit(0))))
    )


def _compute_template_weights(templates: DataFrame) -> tuple[DataFrame, int]:
    """Return the L2-normalised TF-IDF ``unit_weight`` per template and term, and the number of templates."""
    keyed = (
        templates.select("license", "text", xxhash64("text").alias("template"))
        .dropna()
        .distinct()
    )
    term_freqs = spool(_compute_term_frequencies(keyed, "license", "template"))
    n_templates = term_freqs.select("license", "template").distinct().count()
    weight = _weight(n_templates)
    doc_freqs = term_freqs.groupBy("term").agg(count("*").alias("n_holders"))
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("license", "template")))
    return (
        spool(
            term_freqs.join(doc_freqs, "term").withColumn("unit_weight", weight / norm)
        ),
        n_templates,
    )


def _match(passages: DataFrame, weights: DataFrame, n_templates: int) -> DataFrame:
    """Compute the ``cosine`` similarity of every passage and template that share a term."""
    weight = _weight(n_templates)
    entry = struct("license", "template", "unit_weight")
    postings = weights.groupBy("term", "n_holders").agg(
        collect_list(entry).alias("entries")
    )
    if weights.count() <= MAX_BROADCAST_POSTINGS:
        postings = broadcast(postings)

    terms = _compute_term_frequencies(
        passages.distinct().repartition("passage"), "passage"
    ).join(postings, "term", "left")
    # A null-template entry accumulates the passage's dot product with itself, so the same pass also gives its norm.
    self_entry = struct(
        lit(None).alias("license"),
        lit(None).alias("template"),
        weight.alias("unit_weight"),
    )
    entries = array_append(coalesce("entries", array()), self_entry)
    norm = sqrt(
        expr("max(IF(template IS NULL, product, NULL))").over(
            Window.partitionBy("passage")
        )
    )
    return (
        terms.select("passage", weight.alias("weight"), inline(entries))
        .groupBy("passage", "license", "template")
        .agg(F.sum(col("weight") * col("unit_weight")).alias("product"))
        .select("passage", "license", F.round(col("product") / norm, 9).alias("cosine"))
        .filter("license IS NOT NULL")
    )


def _resolve_inherited_licenses(file_matches: DataFrame) -> DataFrame:
    """For each directory, return the best match from the nearest directory at or above it with a licence file."""
    dir_licenses = (
        file_matches.filter(_is_license_file())
        .groupBy("directory")
        .agg(F.min(_direct_license_match()).alias("claim"))
    )
    parts = split("directory", "/")
    ancestors = transform(
        parts,
        lambda _, depth: array_join(array_append(F.slice(parts, 1, depth), ""), "/"),
    )
    return (
        file_matches.select("directory")
        .distinct()
        .withColumn("ancestor", explode(ancestors))
        .join(
            spool(dir_licenses).withColumnRenamed("directory", "ancestor"), "ancestor"
        )
        .groupBy("directory")
        .agg(max_by("claim", length("ancestor")).alias("inherited"))
    )
