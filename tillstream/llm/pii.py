"""Redact personally identifiable information (PII) and the terms that could re-identify it.

Regular expressions detect protected entities such as addresses and card numbers. Masking an address is not enough
if the name next to it occurs nowhere else, so corpus statistics are used to score how much each term discloses about
each entity. With ``p`` as a fraction of all documents::

    disclosure = PMI(entity; term) / IC(entity) = log(p(both) / (p(entity) p(term))) / -log p(entity)

The score is 0 for a term that is independent of the entity and 1 for one that identifies it. A term at or above the
threshold is generalised to a prefix, or removed if the prefix also reaches the threshold.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.frames import union_all
from tillstream.llm.corpus import broadcast_if_small, select_document_texts
from tillstream.llm.text import TERM_PATTERN, let, extract_matches
from tillstream.storage import materialize, release_materialized

TERM_KIND = "term"
_REDACTION_PLACEHOLDER = "[REMOVED]"


@dataclass(frozen=True)
class Detector:
    """Regex detector for one ``kind`` of entity. ``identify`` normalizes a match, or returns null if it is invalid."""

    kind: str
    pattern: str
    identify: Callable[[Column], Column] = F.lower


def _normalize_ip_address(value: Column) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda octet: octet.try_cast("int"))
    return F.when(
        F.forall(octets, lambda octet: octet <= 255),
        F.concat_ws(".", octets.cast("array<string>")),
    )


def _normalize_card_number(value: Column) -> Column:
    def luhn_term(character: Column, index: Column) -> Column:
        scaled = (F.ascii(character) - ord("0")) * (1 + index % 2)
        return F.when(scaled > 9, scaled - 9).otherwise(scaled)

    digits = F.regexp_replace(value, "[^0-9]", "")
    checksum = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), luhn_term),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(F.length(digits).between(16, 19) & (checksum % 10 == 0), digits)


def _normalize_phone_number(value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return F.when(F.length(digits).between(8, 15), digits)


# Lookbehinds and possessive quantifiers don't affect matches; they keep long runs linear-time and avoid stack overflow.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _normalize_ip_address),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _normalize_card_number),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _normalize_phone_number),
)


@dataclass(frozen=True)
class DisclosureRule:
    """A term reveals an entity if its disclosure score is at least ``threshold``.

    A term and an entity co-occur in a document if they are at most ``context_chars`` apart. By default one
    co-occurrence is enough, because a name that appears only next to one address identifies it. Raising
    ``min_documents`` avoids redacting rare words that co-occur by chance, but also leaves such names unredacted.
    A generalised term keeps its first ``stem_chars`` characters.
    """

    threshold: float = 0.8
    context_chars: int = 200
    min_documents: int = 1
    stem_chars: int = 3


def sanitise(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    rule: DisclosureRule = DisclosureRule(),
) -> DataFrame:
    """Return the sanitised ``text`` and the replaced ``spans`` for each ``doc_id``.

    Each span has a ``kind``, a ``replacement``, and ``start`` and exclusive ``end`` offsets in code points of the
    original text. Spans are sorted by start, and spans of different kinds may overlap. A revealing term is replaced
    throughout every document that mentions its entity. Documents with no entity mentions are unchanged.
    Null text is treated as empty, and long texts are not truncated. Null and duplicate ids are handled by
    ``deduplicate_by_id``. Other columns are ignored, and empty input produces empty output.
    """
    texts = select_document_texts(docs)
    mentions = materialize(_find_mentions(texts, detectors))
    entity_counts = mentions.groupBy("entity").agg(
        F.count_distinct("doc_id").alias("with_entity")
    )
    eligible_entities = broadcast_if_small(
        entity_counts.where(F.col("with_entity") >= rule.min_documents)
    )
    eligible_mentions = materialize(mentions.join(eligible_entities, "entity"))
    doc_ids = broadcast_if_small(eligible_mentions.select("doc_id").distinct())
    terms = materialize(
        _find_unmasked_terms(
            texts.join(doc_ids, "doc_id"), mentions.join(doc_ids, "doc_id"), rule
        )
    )
    frequencies = materialize(_document_frequencies(texts, rule))
    revealing_forms = broadcast_if_small(
        _find_revealing_forms(
            terms, eligible_mentions, frequencies, texts.count(), rule
        )
    )
    masks = mentions.withColumn("replacement", F.format_string("[%s]", F.upper("kind")))
    sanitised = _replace_spans(
        texts,
        union_all([masks, _find_term_spans(terms, eligible_mentions, revealing_forms)]),
    )
    release_materialized(mentions, eligible_mentions, terms, frequencies)
    return sanitised


def _find_match_spans(texts: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Return each match's ``kind``, ``value``, ``start`` and ``end``, using a running sum of match and gap lengths."""

    def build_step(value: Column, gap: Column) -> Column:
        return F.struct(
            value.alias("value"), (F.length(gap) + F.length(value)).alias("length")
        )

    def build_steps(pattern: str) -> Column:
        def zip_with_gaps(values: Column) -> Column:
            gaps = F.slice(F.split("text", pattern), 1, F.size(values))
            return F.when(F.size(values) > 0, F.zip_with(values, gaps, build_step))

        return let(extract_matches("text", pattern), zip_with_gaps)

    by_kind = F.array(
        *[
            F.struct(
                F.lit(kind).alias("kind"), build_steps(patterns[kind]).alias("steps")
            )
            for kind in patterns
        ]
    )
    matches = texts.select("doc_id", F.inline(by_kind)).select(
        "doc_id", "kind", F.posexplode("steps").alias("n", "step")
    )
    end = F.sum("step.length").over(Window.partitionBy("doc_id", "kind").orderBy("n"))
    spans = matches.select("doc_id", "kind", "step.value", end.cast("int").alias("end"))
    return spans.withColumn("start", F.col("end") - F.length("value"))


def _find_mentions(texts: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return the valid matches. ``entity`` is hashed so that it is never stored in plain text."""
    spans = _find_match_spans(
        texts, {detector.kind: detector.pattern for detector in detectors}
    )
    normalized = [
        F.when(F.col("kind") == detector.kind, detector.identify(F.col("value")))
        for detector in detectors
    ]
    valid_spans = spans.withColumn("value", F.coalesce(*normalized)).where(
        "value IS NOT NULL"
    )
    return valid_spans.select(
        "doc_id", "kind", "start", "end", F.xxhash64("kind", "value").alias("entity")
    )


def _stem(term: Column, rule: DisclosureRule) -> Column:
    return F.when(
        F.length(term) > rule.stem_chars,
        F.concat(F.substring(term, 1, rule.stem_chars), F.lit("*")),
    )


def _find_unmasked_terms(
    texts: DataFrame, mentions: DataFrame, rule: DisclosureRule
) -> DataFrame:
    """Return each ``term`` still visible after masking the mentions, lowercased, with its ``stem`` and offsets.

    ``in_context`` is true if the term is within ``rule.context_chars`` of any mention.
    """
    masks = mentions.selectExpr(
        "doc_id", "start", "start AS mask_start", "end AS mask_end"
    )
    doc_window = Window.partitionBy("doc_id")
    spans = union_all(
        [_find_match_spans(texts, {TERM_KIND: TERM_PATTERN}), masks]
    ).withColumns(
        {
            "masked_to": F.max("mask_end").over(doc_window.orderBy("start")),
            "masked_from": F.min("mask_start").over(
                doc_window.orderBy(F.desc("start"))
            ),
        }
    )
    in_context = F.expr(
        f"least(start - masked_to, masked_from - end) <= {rule.context_chars} AS in_context"
    )
    term = F.lower("value")
    unmasked = spans.where(F.col("end") > F.zeroifnull("masked_to"))
    return unmasked.select(
        "doc_id",
        "start",
        "end",
        term.alias("term"),
        _stem(term, rule).alias("stem"),
        in_context,
    )


def _explode_term_forms(terms: DataFrame) -> DataFrame:
    return terms.withColumn("form", F.explode(F.array_compact(F.array("term", "stem"))))


def _document_frequencies(texts: DataFrame, rule: DisclosureRule) -> DataFrame:
    """Return the document frequency (``with_form``) of each term and stem."""
    distinct_terms = F.array_distinct(
        F.transform(extract_matches("text", TERM_PATTERN), lambda term: F.lower(term))
    )
    forms = let(
        distinct_terms,
        lambda terms: F.array_union(
            terms, F.transform(terms, lambda term: _stem(term, rule))
        ),
    )
    return (
        texts.select(F.explode(forms).alias("form"))
        .groupBy("form")
        .agg(F.count("*").alias("with_form"))
    )


def _find_revealing_forms(
    terms: DataFrame,
    mentions: DataFrame,
    frequencies: DataFrame,
    n_documents: int,
    rule: DisclosureRule,
) -> DataFrame:
    """Return the (``entity``, ``form``) pairs whose term or stem reaches the disclosure threshold."""
    radius = rule.context_chars
    # Bin offsets into fixed-width passages so that the range join compares each mention only with nearby terms.
    mention_bins = F.sequence(
        F.floor(F.col("start") / radius) - 1, F.floor(F.col("end") / radius) + 1
    )
    contexts = mentions.withColumn("passage", F.explode(mention_bins)).selectExpr(
        "doc_id",
        "passage",
        "entity",
        "with_entity",
        f"start - {radius} AS near_from",
        f"end + {radius} AS near_to",
    )
    term_bins = F.sequence(
        F.floor(F.col("start") / radius), F.floor(F.col("end") / radius)
    )
    pairs = (
        terms.where("in_context")
        .withColumn("passage", F.explode(term_bins))
        .join(contexts, ["doc_id", "passage"])
    )
    cooccurrences = (
        _explode_term_forms(pairs.where("end >= near_from AND start <= near_to"))
        .groupBy("entity", "with_entity", "form")
        .agg(F.count_distinct("doc_id").alias("with_both"))
        .where(F.col("with_both") >= rule.min_documents)
    )
    information_content = F.log(n_documents / F.col("with_entity"))
    pmi = information_content + F.log(F.col("with_both") / F.col("with_form"))
    pair_counts = frequencies.join(broadcast_if_small(cooccurrences), "form")
    return pair_counts.where(
        F.try_divide(pmi, information_content) >= rule.threshold
    ).select("entity", "form")


def _find_term_spans(
    terms: DataFrame, mentions: DataFrame, revealing_forms: DataFrame
) -> DataFrame:
    """Return the term spans to redact. Each form is checked once per document to avoid join fan-out across entities."""
    candidates = _explode_term_forms(terms).join(revealing_forms, "form", "left_semi")
    form_entities = (
        candidates.select("doc_id", "form").distinct().join(revealing_forms, "form")
    )
    flagged_forms = (
        form_entities.join(mentions, ["doc_id", "entity"], "left_semi")
        .select("doc_id", "form")
        .distinct()
    )
    flagged_occurrences = candidates.join(flagged_forms, ["doc_id", "form"])
    span_flags = flagged_occurrences.groupBy("doc_id", "start", "end", "stem").agg(
        F.expr("any(form = term) AS term_tells"),
        F.expr("any(form = stem) AS stem_tells"),
    )
    replacement = F.when(~F.col("stem_tells"), F.col("stem")).otherwise(
        _REDACTION_PLACEHOLDER
    )
    return span_flags.where("term_tells").withColumns(
        {"kind": F.lit(TERM_KIND), "replacement": replacement}
    )


def _replace_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Apply the span replacements to each text. A span fully covered by earlier spans inserts no replacement."""
    preceding = (
        Window.partitionBy("doc_id")
        .orderBy("start", "end", "kind")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn("done", F.zeroifnull(F.max("end").over(preceding)))
    edit = F.struct("start", "end", "kind", "replacement", "done")
    edits = broadcast_if_small(
        spans.groupBy("doc_id").agg(F.sort_array(F.collect_list(edit)).alias("edits"))
    )

    def apply_edits(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.concat_ws(
                "", F.slice(characters, start + 1, F.greatest(end - start, F.lit(0)))
            )

        uncovered = F.filter("edits", lambda span: span["end"] > span["done"])
        parts = F.transform(
            uncovered,
            lambda span: F.concat(
                slice_text(span["done"], span["start"]), span["replacement"]
            ),
        )
        return F.concat_ws(
            "", parts, slice_text(F.array_max("edits.end"), F.size(characters))
        )

    return texts.join(edits, "doc_id", "left").select(
        "doc_id",
        F.when(F.isnull("edits"), F.col("text"))
        .otherwise(let(F.split("text", ""), apply_edits))
        .alias("text"),
        F.coalesce(
            F.transform("edits", lambda span: span.dropFields("done")), F.array()
        ).alias("spans"),
    )
