"""Information-theoretic sanitisation (Sánchez and Batet, 2016).

Masking an identifier is not enough if a rare name nearby still allows re-identification. An entity has information
content IC = -log p(entity), of which a term discloses PMI = log p(entity | term) / p(entity). Both are estimated from
the corpus, using the document frequencies of the entity, the term, and their co-occurrence anywhere in a text. A term
that discloses too large a share of any entity's IC is replaced by its most specific safe generalisation, or removed.

A revealing term is replaced in every document, since it discloses its entity even without the identifier. Each text's
distinct terms are looked up first, and term offsets are computed only for the texts that match.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_prepend,
    coalesce,
    col,
    concat,
    explode_outer,
    flatten,
    greatest,
    inline,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    repeat,
    size,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from flagfall.functions import aliased_columns
from flagfall.llm.documents import text_hash
from flagfall.llm.expressions import select_fields
from flagfall.llm.pii.identifiers import (
    IDENTIFIERS,
    LETTERS,
    IdentifierPattern,
    find_identifiers,
)
from flagfall.llm.pii.spans import Slicer, find_matches, replace_spans, with_slicer
from flagfall.operators.joins import (
    join_lookup,
    join_lookup_salted,
    with_keys,
    without_keys,
)
from flagfall.runtime.scratch import materialize

TERM_KIND = "term"
REMOVED = "[REMOVED]"

_TERM = f"[{LETTERS}]+"
_ENCLOSED_TERM = f"(?<=[^{LETTERS}])[{LETTERS}]++(?=[^{LETTERS}])"


def prefixes(term: Column) -> Column:
    """Generalise a term by prefix, without a thesaurus: ``chester`` becomes ``ches*``, then ``ch*``."""
    masks = (
        when(F.length(term) > length, concat(substring(term, 1, length), lit("*")))
        for length in (4, 2)
    )
    return array_compact(array(*masks))


@dataclass(frozen=True)
class SanitisationPolicy:
    """Defines a term as revealing if its PMI with an entity is at least ``disclosure`` times that entity's IC.

    A term and an entity co-occur in any document that contains both, at any distance. A single co-occurrence would
    flag every rare word in the document, so it counts only if the term is entirely within ``context`` characters of a
    mention. ``generalise`` maps a lowercase term to an array of its generalisations, most specific first.
    ``protected`` holds the patterns that match the entities.
    """

    disclosure: float = 0.9
    context: int = 80
    generalise: Callable[[Column], Column] = prefixes
    protected: Sequence[IdentifierPattern] = IDENTIFIERS

    def __post_init__(self) -> None:
        if not 0 < self.disclosure <= 1 or self.context < 0:
            raise ValueError(
                "the disclosure must lie in (0, 1], and the context cannot be negative"
            )
        if not self.protected:
            raise ValueError("at least one kind of entity must be protected")

    def forms(self, terms: Column) -> Column:
        """Return the distinct lowercased terms of an array together with their generalisations."""
        lowercased = transform(array_distinct(terms), lambda term: lower(term))
        hierarchies = transform(
            lowercased, lambda term: array_prepend(self.generalise(term), term)
        )
        return array_distinct(flatten(hierarchies))


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return ``doc_id``, the sanitised ``text`` and ``spans`` (``start``, ``end``, ``kind``, ``replacement``) per row.

    Span offsets refer to the original text. Identifiers come first, ordered by kind and start, then revealing terms
    ordered by start. Documents with neither are unchanged, as are null and empty texts, which still count towards the
    corpus size. The threshold is inclusive, and an entity present in every document cannot be revealed. Duplicate
    rows are each counted and get the same result. Texts are never truncated, other columns are ignored, and empty
    input gives empty output.
    """
    texts = docs.select("doc_id", make_valid_utf8("text").alias("text")).select(
        "*", text_hash()
    )
    pii_docs = _with_row_id(_with_mentions(texts, policy).filter("size(mentions) > 0"))
    replacements = materialize(
        _choose_replacements(
            materialize(_find_revealing_forms(texts, pii_docs, policy)), policy
        )
    )

    matched_hashes = materialize(_texts_with_terms(texts, pii_docs, replacements))
    matched_docs = _with_row_id(
        _with_mentions(with_keys(texts, matched_hashes, ["text_hash"]), policy)
    )
    terms = _blank_mentions(matched_docs).select(
        "row", inline(find_matches(col("blanked"), _TERM))
    )
    terms = terms.selectExpr("row", "start", "end", "lower(value) AS form")
    revealing_terms = join_lookup_salted(
        terms, replacements, ["form"], "row", "inner"
    ).withColumn("kind", lit(TERM_KIND))
    sorted_spans = aliased_columns(
        terms="sort_array(collect_list(struct(start, end, kind, replacement)))"
    )
    terms_by_row = revealing_terms.groupBy("row").agg(*sorted_spans)

    masks = transform("mentions", _mask)
    spans = concat(masks, coalesce("terms", array())).alias("spans")
    docs_with_terms = join_lookup(
        matched_docs, materialize(terms_by_row), "row"
    ).select("doc_id", "text", spans)
    unmatched_docs = _with_mentions(
        without_keys(texts, matched_hashes, ["text_hash"]), policy
    ).select("doc_id", "text", masks)
    redacted = replace_spans(
        col("text"), col("spans"), lambda span, _: span["replacement"]
    )
    return docs_with_terms.union(unmatched_docs).withColumn(
        "text", when(size("spans") > 0, redacted).otherwise(col("text"))
    )


def _with_mentions(texts: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    mentions = find_identifiers(col("text"), policy.protected).alias("mentions")
    return select_fields(texts, "doc_id", "text", fields=struct(mentions))


def _with_row_id(df: DataFrame) -> DataFrame:
    return materialize(df.withColumn("row", monotonically_increasing_id()))


def _terms(text_col: str) -> Column:
    return regexp_extract_all(text_col, lit(_TERM), 0)


def _texts_with_terms(
    texts: DataFrame, pii_docs: DataFrame, forms: DataFrame
) -> DataFrame:
    """Return the hashes of texts containing any of ``forms``. Terms adjoining a mention match only after blanking."""
    blanked = _blank_mentions(pii_docs, text_hash()).select("text_hash", "blanked")
    search_texts = texts.select("text_hash", "text").union(blanked)
    terms = search_texts.select(
        "text_hash", explode_outer(array_distinct(_terms("text"))).alias("term")
    )
    matches = with_keys(
        terms.selectExpr("text_hash", "lower(term) AS form"), forms, ["form"]
    )
    return matches.select("text_hash").distinct()


def _find_revealing_forms(
    texts: DataFrame, pii_docs: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return the terms and generalisations that reach the disclosure threshold for any entity.

    The threshold can be rewritten as an upper limit on a form's document frequency: the co-occurrence count times
    the entity's ``slack``. Aggregating to each form's maximum limit first leaves one row per form on both sides of the
    join, so frequent forms cause no skew.
    """
    corpus_size = texts.count()
    contexts = materialize(
        _blank_mentions(pii_docs).select("row", inline(_mention_contexts(policy)))
    )
    row_entities = contexts.select("row", "entity").distinct()
    entities = row_entities.groupBy("entity").agg(
        *aliased_columns(with_entity="count(*)", rows_hash="bit_xor(xxhash64(row))")
    )
    limit_factor = _frequency_limit_factor(col("with_entity"), corpus_size, policy)
    entities = materialize(
        entities.filter(f"with_entity < {corpus_size}").withColumn(
            "slack", limit_factor
        )
    )
    all_forms = texts.select(explode_outer(policy.forms(_terms("text"))).alias("form"))
    frequencies = materialize(all_forms.groupBy("form").count())

    context_forms = contexts.selectExpr("entity", "explode(forms) AS form")
    context_forms = join_lookup_salted(
        context_forms, entities, ["entity"], "form", "inner"
    ).selectExpr("form", "slack", "1L AS with_both")
    cooccurrences = _count_cooccurrences(
        _find_rare_forms(pii_docs, frequencies, corpus_size, policy),
        row_entities,
        entities,
    )
    limits = (
        context_forms.union(cooccurrences)
        .groupBy("form")
        .agg(*aliased_columns(limit="max(with_both * slack)"))
    )
    return (
        limits.join(frequencies, "form", "left")
        .filter("coalesce(count, 1) <= limit")
        .select("form")
    )


def _frequency_limit_factor(
    entity_frequency: Column, corpus_size: int, policy: SanitisationPolicy
) -> Column:
    return F.pow(corpus_size / entity_frequency, 1.0 - policy.disclosure) * (1 + 1e-12)


def _find_rare_forms(
    pii_docs: DataFrame,
    frequencies: DataFrame,
    corpus_size: int,
    policy: SanitisationPolicy,
) -> DataFrame:
    """Return, per ``row``, the recurring forms in its full text whose ``count`` is low enough to be revealing."""
    forms = explode_outer(policy.forms(_terms("blanked"))).alias("form")
    row_forms = materialize(_blank_mentions(pii_docs).select("row", forms))
    recurring_forms = (
        row_forms.groupBy("form")
        .agg(*aliased_columns(with_any="count(*)"))
        .filter("with_any > 1")
    )
    form_counts = recurring_forms.join(frequencies, "form", "left").fillna(1, ["count"])
    rare_forms = form_counts.filter(
        col("count")
        <= col("with_any") * _frequency_limit_factor(lit(2), corpus_size, policy)
    )
    return join_lookup_salted(
        row_forms, materialize(rare_forms), ["form"], "row", "inner"
    )


def _count_cooccurrences(
    forms: DataFrame, row_entities: DataFrame, entities: DataFrame
) -> DataFrame:
    """Return ``form``, ``slack`` and ``with_both`` for each form-entity pair that co-occurs in multiple documents.

    Entities in exactly the same documents (e.g. a copied address list) yield the same pairs, so they are deduplicated.
    """
    entity_groups = entities.filter("with_entity > 1").groupBy(
        "with_entity", "slack", "rows_hash"
    )
    deduped_entities = materialize(
        entity_groups.agg(*aliased_columns(entity="min(entity)"))
    )
    entities_by_row = materialize(
        join_lookup_salted(row_entities, deduped_entities, ["entity"], "row", "inner")
    )
    candidates = join_lookup(forms, entities_by_row, "row", "inner").filter(
        "count <= least(with_any, with_entity) * slack"
    )
    pairs = candidates.groupBy("entity", "form", "slack").agg(
        *aliased_columns(with_both="count(*)")
    )
    return pairs.filter("with_both > 1").drop("entity")


def _choose_replacements(
    revealing_forms: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    hierarchies = revealing_forms.select(
        col("form").alias("term"), posexplode(policy.generalise(col("form")))
    )
    safe_forms = without_keys(
        hierarchies.toDF("term", "height", "form"), revealing_forms, ["form"]
    )
    most_specific = (
        safe_forms.groupBy("term")
        .agg(*aliased_columns(replacement="min_by(form, height)"))
        .withColumnRenamed("term", "form")
    )
    return revealing_forms.join(most_specific, "form", "left").fillna(
        REMOVED, ["replacement"]
    )


def _blank_mentions(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Replace mentions with spaces so that their parts are not extracted as terms. Offsets are preserved."""
    blanked = replace_spans(
        col("text"), col("mentions"), lambda _, length: repeat(lit(" "), length)
    )
    return select_fields(
        docs, "row", "mentions", *extra_cols, fields=struct(blanked.alias("blanked"))
    )


def _mention_contexts(policy: SanitisationPolicy) -> Column:
    """Return each mention's ``entity`` hash and nearby ``forms``. An extra character per side detects partial terms."""

    def extract_contexts(slicer: Slicer) -> Column:
        def extract_context(mention: Column) -> Column:
            context_text = slicer(
                greatest(mention["start"] - policy.context, lit(0)),
                mention["end"] + policy.context + 2,
            )
            digits = when(
                mention["kind"].isin("card", "phone"),
                regexp_replace(mention["value"], "[^0-9]", ""),
            )
            entity = xxhash64(
                mention["kind"], digits.otherwise(lower(mention["value"]))
            )
            forms = policy.forms(
                regexp_extract_all(context_text, lit(_ENCLOSED_TERM), 0)
            )
            return struct(entity.alias("entity"), forms.alias("forms"))

        return transform("mentions", extract_context)

    return with_slicer(concat(lit(" "), "blanked", lit(" ")), extract_contexts)


def _mask(mention: Column) -> Column:
    replacement = concat(lit("["), upper(mention["kind"]), lit("]"))
    return mention.dropFields("value").withField("replacement", replacement)
