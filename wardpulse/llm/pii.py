"""Information-theoretic PII sanitisation (based on Sánchez and Batet, "C-sanitized", 2016).

The *protected entities* are the email addresses, IP addresses, card numbers and phone numbers in a corpus. Masking
them is not enough if a name or street that always co-occurs with one still identifies it. Corpus statistics are
therefore used to measure how much each term t reveals about each entity e:

    disclosure(t, e) = PMI(e; t) / IC(e) = log(p(e, t) / (p(e) p(t))) / -log p(e)

The probabilities are relative document frequencies, and p(e, t) counts documents that contain both at any distance. A
score of 1 means the term is as informative as the entity itself. A term that reaches the threshold is sanitised in
every document, whether or not the entity is present. It is generalised to its prefix if all terms with that prefix
together stay below the threshold, and is redacted otherwise.

The module uses only Spark SQL expressions, and runs in time linear in the text length up to a log factor. The exception
is pair counting, whose cost per text is its recurring entities times its terms that are rare enough to reveal one.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardpulse.functions.arrays import let, prefix_scan
from wardpulse.llm.columns import text_hash, text_or_empty
from wardpulse.llm.spans import between, with_spans
from wardpulse.operators.skew import join_lookup_table
from wardpulse.storage.scratch import Materializer, is_small, scratch_tables

# Regex for each entity kind. The lookbehinds and possessive quantifiers do not affect the matches; they keep matching
# linear and avoid stack overflows on very long words and digit sequences.
ENTITY_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SPAN_KINDS = (*ENTITY_PATTERNS, "term")
REDACTION_MASK = "[REDACTED]"

_TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"
_TERM = f"[{_TERM_CHARACTERS}]+"
_NOT_TERM = f"[^{_TERM_CHARACTERS}]+"
_DOCUMENT_KEY = ("doc_id", "text_hash")
_POSITION_COLUMNS = ("start", "end", "first_byte", "end_byte")


@dataclass(frozen=True)
class DisclosureConfig:
    """Settings for detecting and generalising terms that reveal an entity.

    Attributes:
        threshold: A term is sanitised if it discloses at least this fraction of an entity's information content.
        min_texts: The minimum number of distinct texts containing both the term and the entity. With less support,
            any rare word that co-occurs by chance would look like a perfect predictor.
        stem_letters: The prefix length of a generalised term.
    """

    threshold: float = 0.9
    min_texts: int = 3
    stem_letters: int = 3


def sanitise(
    docs: DataFrame, config: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Mask each entity with its kind, such as ``[EMAIL]``, and generalise or redact the terms that reveal one.

    Each kind is matched independently, leftmost first and without overlap. Matches that fail validation are dropped:
    an IP address needs octets up to 255, a card 14 to 19 digits that pass the Luhn check, and a phone 10 to 15 digits.
    Overlapping spans are merged and replaced with the first span's mask. Ids may be null or duplicated; every row
    counts in the statistics, and identical texts get identical results. A null text has no spans and stays null.

    Returns:
        ``docs`` with the sanitised ``text``, and ``spans``: ``kind``, ``start`` and exclusive ``end`` in code points
        of the original text, sorted by start and then in ``SPAN_KINDS`` order. Terms inside an entity are omitted.
    """
    texts = docs.select(
        "doc_id", text_hash().alias("text_hash"), text_or_empty().alias("text")
    )
    with scratch_tables("pii") as store:
        mentions = store(_find_mentions(texts))
        revealing_terms = store(_find_revealing_terms(texts, mentions, config, store))
        entity_spans = mentions.select(
            *_DOCUMENT_KEY,
            "kind",
            *_POSITION_COLUMNS,
            F.format_string("[%s]", F.upper("kind")).alias("mask"),
        )
        rank = F.array_position(F.array(*map(F.lit, SPAN_KINDS)), F.col("kind")).alias(
            "rank"
        )
        span = F.struct("start", rank, "kind", *_POSITION_COLUMNS[1:], "mask")
        doc_spans = entity_spans.unionByName(
            _locate_terms(texts, revealing_terms, store)
        ).groupBy(*_DOCUMENT_KEY)
        doc_spans = doc_spans.agg(F.sort_array(F.collect_set(span)).alias("spans"))
        annotated = with_spans(
            docs,
            doc_spans.withColumn("spans", _drop_nested_term_spans(F.col("spans"))),
            is_rare=True,
        )
    spans = F.col("spans")
    masked_text = F.when(F.size(spans) > 0, _mask_spans(spans)).otherwise(F.col("text"))
    output_spans = F.arrays_zip(
        *(spans[name].alias(name) for name in ("kind", "start", "end"))
    )
    return annotated.withColumns({"text": masked_text, "spans": output_spans})


def _find_matches(pattern: str) -> Column:
    """Return each match in ``text`` with its ``value`` and its code point and byte offsets, or null if none match."""

    def locate_matches(values: Column) -> Column:
        def compute_offsets(segments: Column) -> Column:
            ends = prefix_scan(F.transform(segments, F.length), operator.add).alias(
                "end"
            )
            end_bytes = prefix_scan(
                F.transform(segments, F.octet_length), operator.add
            ).alias("end_byte")
            return F.transform(
                F.arrays_zip(values.alias("value"), ends, end_bytes), add_start_offsets
            )

        gaps = F.slice(F.split("text", pattern), 1, F.size(values))
        return F.when(
            F.size(values) > 0,
            let(
                F.zip_with(gaps, values, lambda gap, value: F.concat(gap, value)),
                compute_offsets,
            ),
        )

    def add_start_offsets(match: Column) -> Column:
        start = match["end"] - F.length(match["value"])
        first_byte = match["end_byte"] - F.octet_length(match["value"])
        return match.withField("start", start).withField("first_byte", first_byte)

    return let(F.regexp_extract_all("text", F.lit(pattern), 0), locate_matches)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_valid_entity(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(
            F.split(value, r"\."),
            lambda octet: octet.rlike("^0*+(1?[0-9]{0,2}|2[0-4][0-9]|25[0-5])$"),
        )
    if kind == "card":
        return F.when(
            F.length(_extract_digits(value)).between(14, 19),
            _passes_luhn(_extract_digits(value)),
        ).otherwise(False)
    if kind == "phone":
        return F.length(_extract_digits(value)).between(10, 15)
    return F.lit(True)


def _passes_luhn(digits: Column) -> Column:
    weighted = F.transform(
        F.split(F.reverse(digits), ""), lambda digit, i: digit.cast("int") * (1 + i % 2)
    )
    digit_sum = F.aggregate(
        weighted,
        F.lit(0),
        lambda total, value: total + value - 9 * (value > 9).cast("int"),
    )
    return digit_sum % 10 == 0


def _extract_terms(text: Column) -> Column:
    return F.array_remove(F.array_distinct(F.split(F.lower(text), _NOT_TERM)), "")


def _stem(term: Column, config: DisclosureConfig) -> Column:
    return F.concat(F.substring(term, 1, config.stem_letters), F.lit("*"))


def _extract_terms_and_stems(text: Column, config: DisclosureConfig) -> Column:
    return let(
        _extract_terms(text),
        lambda terms: F.array_union(
            terms, F.transform(terms, lambda t: _stem(t, config))
        ),
    )


def _find_mentions(texts: DataFrame) -> DataFrame:
    """Return the position of each entity mention, with a hash of its kind and normalised value in ``entity``."""

    def build_mention(kind: str, match: Column) -> Column:
        value = (
            _extract_digits(match["value"])
            if kind in ("card", "phone")
            else F.lower(match["value"])
        )
        return F.struct(
            F.lit(kind).alias("kind"),
            *(match[name].alias(name) for name in _POSITION_COLUMNS),
            F.xxhash64(F.lit(kind), value).alias("entity"),
        )

    def extract_mentions(kind: str) -> Column:
        valid_matches = F.filter(
            _find_matches(ENTITY_PATTERNS[kind]),
            lambda match: _is_valid_entity(kind, match["value"]),
        )
        may_match = F.col("text").contains("@") if kind == "email" else F.lit(True)
        return F.coalesce(
            F.when(
                may_match,
                F.transform(valid_matches, lambda match: build_mention(kind, match)),
            ),
            F.array(),
        )

    mentions = texts.filter(F.col("text").rlike("[0-9@]")).select(
        *_DOCUMENT_KEY, F.inline(F.concat(*map(extract_mentions, ENTITY_PATTERNS)))
    )
    return mentions.groupBy(*mentions.columns).agg(F.count("*").alias("n_rows"))


def _count_documents(
    occurrences: DataFrame, keys: list[str], count_col: str, config: DisclosureConfig
) -> DataFrame:
    """Count documents per key, given one row per key and text. Keep keys found in at least ``min_texts`` texts."""
    return (
        occurrences.groupBy(*keys)
        .agg(F.sum("n_rows").alias(count_col), F.count("*").alias("n_texts"))
        .filter(F.col("n_texts") >= config.min_texts)
        .drop("n_texts")
    )


def _find_revealing_terms(
    texts: DataFrame, mentions: DataFrame, config: DisclosureConfig, store: Materializer
) -> DataFrame:
    """Return each ``term`` that reaches the disclosure threshold for any entity, with its replacement ``mask``."""
    entity_occurrences = store(
        mentions.groupBy("entity", *_DOCUMENT_KEY)
        .agg(F.max("n_rows").alias("n_rows"))
        .groupBy("entity", "text_hash")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    entity_counts = store(
        _count_documents(entity_occurrences, ["entity"], "with_entity", config)
    )
    entities_by_text = store(
        join_lookup_table(
            entity_occurrences, entity_counts, ["entity"], F.col("text_hash")
        )
        .groupBy("text_hash", "n_rows")
        .agg(
            F.collect_list(F.struct("entity", "with_entity")).alias("entities"),
            F.max("with_entity").alias("most"),
        )
    )
    text_terms = store(
        join_lookup_table(
            texts, entities_by_text.drop("entities"), ["text_hash"], F.col("doc_id")
        )
        .dropDuplicates(["text_hash"])
        .select(
            "text_hash",
            "n_rows",
            "most",
            F.explode(_extract_terms_and_stems(F.col("text"), config)).alias("term"),
        )
    )

    term_occurrences = texts.select(
        F.explode(_extract_terms_and_stems(F.col("text"), config)).alias("term")
    )
    candidate_terms = store(
        _count_documents(text_terms, ["term"], "with_any", config).select("term")
    )
    if is_small(candidate_terms):
        doc_frequencies = (
            term_occurrences.join(F.broadcast(candidate_terms), "term", "left_semi")
            .groupBy("term")
            .count()
        )
    else:
        doc_frequencies = (
            term_occurrences.groupBy("term").count().join(candidate_terms, "term")
        )
    doc_frequencies = store(doc_frequencies.withColumnRenamed("count", "with_term"))

    n_documents = texts.count()

    def meets_threshold(entity_count: Column, joint_count: Column) -> Column:
        information_content = F.log(n_documents / entity_count)
        return (
            F.try_divide(
                information_content + F.log(joint_count / F.col("with_term")),
                information_content,
            )
            >= config.threshold
        )

    def can_meet_threshold(entity_count: Column) -> Column:
        """Check that a term is rare enough to meet the threshold if it occurs in all of the entity's documents.

        The added 1 allows for rounding error.
        """
        return (
            F.col("with_term")
            <= entity_count * F.pow(n_documents / entity_count, 1 - config.threshold)
            + 1
        )

    rare_terms = join_lookup_table(
        text_terms, doc_frequencies, ["term"], F.col("text_hash")
    ).filter(can_meet_threshold(F.col("most")))
    cooccurrences = (
        join_lookup_table(
            rare_terms,
            entities_by_text.select("text_hash", "entities"),
            ["text_hash"],
            F.col("term"),
        )
        .select("term", "with_term", "n_rows", F.inline("entities"))
        .filter(can_meet_threshold(F.col("with_entity")))
    )
    pair_counts = _count_documents(
        cooccurrences,
        ["entity", "with_entity", "term", "with_term"],
        "with_both",
        config,
    )
    risky = store(
        pair_counts.filter(meets_threshold(F.col("with_entity"), F.col("with_both")))
        .select("term")
        .distinct()
    )

    term = F.col("term")
    is_stem = F.col("term").endswith("*")
    risky_stems = risky.filter(is_stem).select(
        term.alias("stem"), F.lit(REDACTION_MASK).alias("mask")
    )
    risky_terms = risky.filter(~is_stem).withColumn("stem", _stem(term, config))
    stemmed = join_lookup_table(risky_terms, risky_stems, ["stem"], term, "left")
    mask = F.when(
        F.length(term) > config.stem_letters, F.coalesce("mask", "stem")
    ).otherwise(REDACTION_MASK)
    return stemmed.select("term", mask.alias("mask"))


def _locate_terms(
    texts: DataFrame, revealing_terms: DataFrame, store: Materializer
) -> DataFrame:
    """Find every occurrence of a revealing term. Offsets are computed only for texts that contain one."""
    text_terms = texts.select(
        *_DOCUMENT_KEY, F.explode(_extract_terms(F.col("text"))).alias("term")
    )
    matching_hashes = (
        join_lookup_table(
            text_terms, revealing_terms, ["term"], F.struct(*_DOCUMENT_KEY), "left_semi"
        )
        .select("text_hash")
        .distinct()
    )
    words = (
        join_lookup_table(
            texts, store(matching_hashes), ["text_hash"], F.col("doc_id"), "left_semi"
        )
        .select(*_DOCUMENT_KEY, F.inline(_find_matches(_TERM)))
        .withColumn("term", F.lower("value"))
    )
    term_spans = join_lookup_table(
        words, revealing_terms, ["term"], F.struct(*_DOCUMENT_KEY, "start")
    )
    return term_spans.select(
        *_DOCUMENT_KEY, F.lit("term").alias("kind"), *_POSITION_COLUMNS, "mask"
    )


def _drop_nested_term_spans(spans: Column) -> Column:
    def filter_spans(running_max_ends: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return (span["kind"] != "term") | F.coalesce(
                span["end"] > F.get(running_max_ends, i - 1), F.lit(True)
            )

        return F.filter(spans, should_keep)

    return let(prefix_scan(spans["end"], F.greatest), filter_spans)


def _mask_spans(spans: Column) -> Column:
    def build_masked_text(running_max_ends: Column) -> Column:
        def get_mask(span: Column, i: Column) -> Column:
            return F.when(
                F.coalesce(
                    span["first_byte"] >= F.get(running_max_ends, i - 1), F.lit(True)
                ),
                span["mask"],
            )

        parts = between(spans["first_byte"], running_max_ends)
        return F.array_join(
            F.zip_with(
                parts,
                F.transform(spans, get_mask),
                lambda part, mask: F.concat_ws("", part, mask),
            ),
            "",
        )

    return let(prefix_scan(spans["end_byte"], F.greatest), build_masked_text)
