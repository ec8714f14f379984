"""Check PII detection against reference regexes and the disclosure formula. All personal data is synthetic."""

import hashlib
import math
import re
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, when

from flagfall.llm import queries
from flagfall.llm.pii.identifiers import (
    IDENTIFIERS,
    IdentifierPattern,
    find_identifiers,
)
from flagfall.llm.pii.sanitisation import SanitisationPolicy, sanitise
from tests.llm.corpus import (
    TextGenerator,
    make_documents,
    read_sample_rows,
    table,
    with_clashing_columns,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * n, 10)) for n in digits[1::2])) % 10
        == 0
    )


PII_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_mentions(text):
    return [
        (*match.span(), match[0], kind)
        for kind, (pattern, is_valid) in PII_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def reference_disclosure_spans(texts, threshold=0.9, context_chars=80):
    """Return each text's spans of terms whose PMI with an entity reaches `threshold` times its information content."""
    term_counts = Counter()
    entity_counts = Counter()
    pair_counts = Counter()
    nearby_pairs = set()
    terms_by_text = []
    for text in texts:
        terms, mentions = [
            (*term.span(), term[0].lower()) for term in re.finditer(r"[^\W_]+", text)
        ], reference_mentions(text)
        candidates = [
            term
            for term in terms
            if all(term[1] <= start or end <= term[0] for start, end, *_ in mentions)
        ]
        term_counts.update({term for *_, term in terms})
        entity_counts.update({value for _, _, value, _ in mentions})
        pair_distances = (
            (value, term, start - a, b - end)
            for start, end, value, _ in mentions
            for a, b, term in candidates
        )
        pair_counts.update(
            {(value, term) for _, _, value, _ in mentions for *_, term in candidates}
        )
        nearby_pairs.update(
            {
                (value, term)
                for value, term, *distances in pair_distances
                if max(distances) <= context_chars
            }
        )
        terms_by_text.append(candidates)

    def disclosure_ratio(entity, term):
        information = math.log(len(texts) / entity_counts[entity])
        return (
            math.log(pair_counts[entity, term] / term_counts[term]) + information
        ) / information

    supported_pairs = nearby_pairs | {
        pair for pair, count in pair_counts.items() if count > 1
    }
    revealing_terms = {
        term
        for entity, term in supported_pairs
        if disclosure_ratio(entity, term) >= threshold
    }
    return [
        [(start, end) for start, end, term in terms if term in revealing_terms]
        for terms in terms_by_text
    ]


def sanitised_texts(spark, texts, policy):
    return [
        row.text
        for row in sorted(sanitise(make_documents(spark, texts), policy).collect())
    ]


def test_identifiers_match_reference_regexes(spark):
    generator = TextGenerator(1)
    parts = [
        *"@@..--+  _(a1😀",
        "a@b.c",
        "1.2.3.",
        "256",
        "0001",
        "4111 1111 1111 1111",
        "+1 (555) 010",
        "99999999999",
    ]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        *(
            "".join(generator.choices(parts, k=generator.randrange(25)))
            for _ in range(1500)
        ),
    ]
    rows = (
        make_documents(spark, texts)
        .select("text", find_identifiers(col("text")))
        .collect()
    )
    assert all(mentions == reference_mentions(text) for text, mentions in rows)
    assert {
        mention.kind for _, mentions in rows for mention in mentions
    } == PII_DETECTORS.keys()


def test_long_runs_are_searched_in_linear_time(spark):
    texts = [
        run * 300_000 + " a@b.test" for run in ("a", "7", "1 ", "1.", "+1", "a@")
    ] + ["a@b" + ".c" * 300_000]
    emails = F.filter(
        find_identifiers(col("text")), lambda mention: mention["kind"] == "email"
    )
    assert make_documents(spark, texts).select(emails[0]["end"]).collect() == [
        (len(text),) for text in texts
    ]


def test_revealing_terms_get_minimal_safe_generalisation(spark):
    texts = [
        "Ask Quillon from Chester or Zyx: ann@clinic.test",
        "Zyx was here",
        *["ask from quiet or chess"] * 30,
    ]
    strict, lenient = (
        sanitised_texts(spark, texts, SanitisationPolicy(threshold))
        for threshold in (0.8, 0.81)
    )
    assert strict == [
        "Ask qu* from ches* or [REMOVED]: [EMAIL]",
        "[REMOVED] was here",
        *texts[2:],
    ]
    assert lenient[0] == "Ask qu* from ches* or Zyx: [EMAIL]"


def test_redacts_revealing_terms_in_documents_without_identifiers(spark, no_broadcasts):
    # The names and addresses are made up for this test.
    cases = [
        *[("Zyx: ann@ward.test", "[REMOVED]: [EMAIL]")] * 8,
        ("ZYX, ask zyx", "[REMOVED], ask [REMOVED]"),
    ]
    cases += [
        ("ask Vok10.0.0.1", "ask [REMOVED][IP]"),
        *[("ask again", "ask again")] * 60,
    ]
    assert sanitised_texts(
        spark, [text for text, _ in cases], SanitisationPolicy()
    ) == [text for _, text in cases]


def test_co_occurrence_is_counted_over_whole_documents(spark, no_broadcasts):
    # The names and addresses are made up for this test.
    body = "ask again " * 30
    texts = [
        *[f"Zyx {body} ann@ward.test desk@ward.test"] * 2,
        f"Oneoff {body} eve@ward.test",
        *[body] * 60,
    ]
    texts += [f"{body} Vok bob@ward.test", *[f"Vok {body} bob@ward.test"] * 5]
    expected = [
        re.sub(r"\S+@\S+", "[EMAIL]", re.sub("Zyx|Vok", "[REMOVED]", text))
        for text in texts
    ]
    assert sanitised_texts(spark, texts, SanitisationPolicy()) == expected


def test_supports_thesaurus_based_generalisation(spark, no_broadcasts):
    def get_hypernyms(term):
        return when(term.isin("kuru", "flu"), array(lit("illness"))).otherwise(array())

    texts = ["10.0.0.1 has kuru, unlike faraway", *["it has flu"] * 30]
    first, *_ = sanitised_texts(
        spark, texts, SanitisationPolicy(context=12, generalise=get_hypernyms)
    )
    assert first == "[IP] has illness, unlike faraway"


def test_listed_names_are_protected_like_identifiers(spark):
    policy = SanitisationPolicy(
        protected=[
            *IDENTIFIERS,
            IdentifierPattern.listed("diagnosis", ["Öx", "öx (type b)", ""]),
        ]
    )
    texts = [
        "ÖX (Type B) needs Zyvrel",
        "a@b.test needs rest",
        *["möx öxen needs rest"] * 30,
    ]
    assert sanitised_texts(spark, texts, policy) == [
        "[DIAGNOSIS] needs [REMOVED]",
        "[EMAIL] needs rest",
        *texts[2:],
    ]


def test_sanitises_edge_case_rows(spark):
    padding = "\N{ZERO WIDTH NO-BREAK SPACE}😀 "
    cases = [
        (1, None, None),
        (2, "", ""),
        (None, f"{padding}+1.20.30.40 555 {padding}", f"{padding}[PHONE] {padding}"),
    ]
    cases += [
        *[(3, "a@b.test", "[EMAIL]")] * 2,
        (4, "1.2.3.4, " * 20_000, "[IP], " * 20_000),
    ]
    docs = with_clashing_columns(
        table(spark, "doc_id long, text string", [case[:2] for case in cases])
    )
    assert Counter(row[:2] for row in sanitise(docs).collect()) == Counter(
        case[::2] for case in cases
    )


def test_empty_corpus_returns_no_rows(spark):
    assert sanitise(make_documents(spark, [])).isEmpty()


def test_sample_spans_match_reference(spark, sample):
    docs = read_sample_rows(sample, "documents")
    rows = {row.doc_id: row for row in queries.personal_data(spark, sample).collect()}
    for doc, term_spans in zip(
        docs, reference_disclosure_spans([doc["text"] for doc in docs]), strict=True
    ):
        row, mentions = rows[doc["doc_id"]], reference_mentions(doc["text"])
        mention_spans = [f"{kind}:{start}:{end}" for start, end, _, kind in mentions]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(mention_spans).encode()).hexdigest()
        )
        assert row.spans == ",".join(
            mention_spans + [f"term:{start}:{end}" for start, end in term_spans]
        )
        assert [row[f"n_{kind}"] for kind in PII_DETECTORS] == [
            sum(mention[3] == kind for mention in mentions) for kind in PII_DETECTORS
        ]
        assert (row.sanitised_text == doc["text"]) == (not mentions and not term_spans)
    assert any("term" in row.spans for row in rows.values())
