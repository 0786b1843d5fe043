"""Redact personal data (PII) and the terms from which it could be inferred (Sánchez and Batet, 2016).

The protected entities are the identifiers detected by `identifiers.py`. Masking one is not enough if a co-occurring
term, such as a rare surname, allows re-identification from the rest of the corpus. A term's *disclosure* score for an
entity is their pointwise mutual information (PMI) divided by the entity's information content: 0 if they are
independent, 1 if the term fully identifies the entity.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from farehouse.functions.columns import aliased_exprs
from farehouse.llm.corpus import text_key, select_texts
from farehouse.llm.identifiers import Span, canonical_value, find_identifiers
from farehouse.llm.skew import attach
from farehouse.llm.tasks import Columns, map_partitions, map_rows
from farehouse.sources.scratch import Materializer, materialize, temporary_tables

# Terms are generalised to a prefix of this length plus "*", unless that stem also exceeds the disclosure threshold.
STEM_LENGTH = 2
TERM = re.compile(r"\w{3,}")
MAX_BUFFERED_TERMS = 500_000


def sanitise(docs: DataFrame, max_disclosure: float = 0.75) -> DataFrame:
    """Redact identifiers and the terms that disclose them.

    Returns one row per input row: `doc_id`, the redacted `spans` (`kind`, `start`, `end` in code points, sorted by
    start) and the sanitised `text`.

    Identifiers become `[EMAIL]`, `[IP]`, `[CARD]` or `[PHONE]`. A term co-occurs with an identifier if both appear
    anywhere in the same text. If its disclosure score exceeds `max_disclosure`, even from a single co-occurrence,
    the term is replaced in every text that contains the identifier. The replacement is its stem, or `[REDACTED]`
    if the stem also exceeds the threshold. These spans have kind `term`.

    Frequencies are counted over all rows, including duplicates. Texts without identifiers are returned unchanged,
    and null texts become empty strings.

    Texts are never truncated, other columns are ignored, and empty input returns an empty result.
    """
    keyed_docs = select_texts(docs).select("*", text_key())
    with temporary_tables(docs.sparkSession, "sanitise") as store:
        cooccurrences = _entity_term_cooccurrences(
            store(_extract_entities_and_terms(keyed_docs)), store
        )
        scored = _score_disclosures(keyed_docs, cooccurrences, store)
        risky_pairs = store(
            scored.where(F.col("disclosure") > max_disclosure).select(
                "entity", "term", "n_texts"
            )
        )
        flagged = attach(
            cooccurrences,
            risky_pairs,
            ["entity", "term"],
            "inner",
            weight="n_texts",
            spread=["text_key"],
        )
        terms_by_text = flagged.groupBy("text_key").agg(
            *aliased_exprs(telling="collect_set(term)", n_rows="max(n_rows)")
        )
        terms_by_text = materialize(terms_by_text, "telling-terms")
    annotated_docs = attach(
        keyed_docs, terms_by_text, ["text_key"], weight="n_rows", spread=["doc_id"]
    )
    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long>>, text string"
    return map_rows(
        annotated_docs.select("doc_id", "text", "telling"), _redact_document, schema
    )


def _extract_entities_and_terms(keyed_docs: DataFrame) -> DataFrame:
    """Extract the `entities` and `terms` (including stems) of each distinct text that contains an identifier.

    Entities are hashed so that scratch tables never store them in plaintext.
    """

    def extract(key: int, text: str) -> Iterator[tuple]:
        if spans := find_identifiers(text):
            entities = {
                xxh64_intdigest(canonical_value(text, span).encode()) >> 1
                for span in spans
            }
            yield key, sorted(entities), sorted(
                _with_stems(TERM.findall(_mask_spans(text, spans)))
            )

    extracted = map_rows(
        keyed_docs.select("text_key", "text"),
        extract,
        "text_key long, entities array<long>, terms array<string>",
    )
    return extracted.groupBy(*extracted.columns).agg(*aliased_exprs(n_rows="count(*)"))


def _entity_term_cooccurrences(extracted: DataFrame, store: Materializer) -> DataFrame:
    """Return the (entity, term) pairs of each distinct text. `n_entity` counts the rows that mention the entity.

    Entities that occur in exactly the same texts are disclosed by the same terms, so only one representative is
    kept. This avoids a cross product of entities and terms for texts such as address directories.
    """
    mentions = extracted.selectExpr("text_key", "n_rows", "explode(entities) AS entity")
    entities = mentions.groupBy("entity").agg(
        *aliased_exprs(n_entity="sum(n_rows)", texts_key="bit_xor(text_key)")
    )
    representatives = store(
        entities.groupBy("texts_key", "n_entity")
        .agg(*aliased_exprs(entity="min(entity)"))
        .drop("texts_key")
    )
    mentions = attach(
        mentions,
        representatives,
        ["entity"],
        "inner",
        weight="n_entity",
        spread=["text_key"],
    )
    with_terms = mentions.join(extracted.select("text_key", "terms"), "text_key")
    return with_terms.select(*mentions.columns, F.explode("terms").alias("term"))


def _score_disclosures(
    keyed_docs: DataFrame, cooccurrences: DataFrame, store: Materializer
) -> DataFrame:
    """Compute the disclosure score of every (entity, term) pair, with no minimum frequency.

    An entity that occurs in every document has zero information content, so its score is null.
    """
    counts = aliased_exprs(n_both="sum(n_rows)", n_texts="count(*)")
    pairs = store(cooccurrences.groupBy("entity", "n_entity", "term").agg(*counts))
    partial_counts = map_partitions(
        keyed_docs.select("text"), _count_terms, "term string, n_rows long"
    )
    frequencies = partial_counts.groupBy("term").agg(
        *aliased_exprs(n_term="sum(n_rows)")
    )
    terms = store(
        frequencies.join(
            pairs.groupBy("term").agg(*aliased_exprs(n_entities="count(*)")), "term"
        )
    )
    pairs = attach(
        pairs, terms, ["term"], "inner", weight="n_entities", spread=["entity"]
    )
    information_content = F.log(F.lit(keyed_docs.count()) / F.col("n_entity"))
    mutual_information = information_content + F.log(F.col("n_both") / F.col("n_term"))
    # Round so that floating-point error in the logarithms cannot push a score equal to the threshold above it.
    return pairs.withColumn(
        "disclosure", F.round(F.try_divide(mutual_information, information_content), 12)
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield partial document frequencies for a partition's terms and stems, excluding text inside identifiers."""
    counts = Counter()
    for batch in batches:
        for text in batch["text"].to_pylist():
            counts.update(
                _with_stems(TERM.findall(_mask_spans(text, find_identifiers(text))))
            )
        if len(counts) > MAX_BUFFERED_TERMS:
            yield list(counts), list(counts.values())
            counts.clear()
    yield list(counts), list(counts.values())


def _redact_document(
    doc_id: int, text: str, telling: list[str] | None
) -> Iterator[tuple]:
    spans = find_identifiers(text)
    replacements = {span: f"[{span.kind.upper()}]" for span in spans}
    if telling := set(telling or ()):
        for match in TERM.finditer(_mask_spans(text, spans)):
            term = match[0].lower()
            if _stem(term) in telling:
                replacements[Span("term", *match.span())] = "[REDACTED]"
            elif term in telling:
                replacements[Span("term", *match.span())] = _stem(match[0])
    spans = sorted(replacements, key=lambda span: span.start)
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], replacements[span]]
        cursor = max(cursor, span.end)
    yield doc_id, spans, "".join([*parts, text[cursor:]])


def _mask_spans(text: str, spans: list[Span]) -> str:
    """Replace each span with spaces, preserving character offsets."""
    parts, cursor = [], 0
    for _, start, end in spans:
        parts += [text[cursor:start], " " * (end - max(start, cursor))]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _stem(term: str) -> str:
    return term[:STEM_LENGTH] + "*"


def _with_stems(words: Iterable[str]) -> set[str]:
    terms = set(map(str.lower, words))
    return terms.union(map(_stem, terms))
