"""The insults in these tests are synthetic and do not target anyone."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.llm.lexicon import MAX_TERM_LETTERS, TermTrie
from patronage.llm.toxicity import (
    Term,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from tests.comparing import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, generate_random_text, words

EXAMPLE_SCHEMA = "text string, label boolean"
PREDEFINED_MODEL = ToxicityModel(
    [
        Term("idiot"),
        Term("oaf"),
        Term("nincompoop"),
        Term("loser"),
        Term("closer", weight=0),
    ]
)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


@pytest.fixture(scope="module")
def scan(documents):
    return (
        lambda model, *texts: score_toxicity(documents(*enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("abé", min_size=1, max_size=6), st.integers(0, 3), max_size=8
    ),
    st.lists(st.text("abéz", max_size=8), max_size=20),
)
def test_trie_matches_nearest_term_by_edit_distance(lexicon, words):
    for word, term, edits in zip(
        words,
        *TermTrie(list(lexicon), list(lexicon.values())).match(words),
        strict=True,
    ):
        distances = [
            (edit_distance(word, text), index, limit)
            for index, (text, limit) in enumerate(lexicon.items())
        ]
        assert (edits, term) == min(
            ((d, index) for d, index, limit in distances if d <= limit), default=(0, -1)
        )


def test_edit_tolerance_grows_with_term_length_and_is_zero_for_allowlisted_words(scan):
    (row,) = scan(
        PREDEFINED_MODEL,
        "IDIOT id1ot id!ot idot idioot idyat oaf oak ninc0mp0op closer l0ser",
    )
    assert [
        (mention.position, mention.term, mention.edits) for mention in row.mentions
    ] == [
        *((position, "idiot", min(position, 1)) for position in range(5)),
        (6, "oaf", 0),
        (8, "nincompoop", 2),
        (10, "loser", 1),
    ]


def test_context_separates_quotation_from_abuse(scan):
    texts = (
        "well you are an idiot",
        "well he is an idiot",
        "she called him an idiot",
        "she said “you idiot”",
    )
    targeted, plain, reported, quoted = (
        row.score for row in scan(PREDEFINED_MODEL, *texts)
    )
    assert targeted > plain > 0.5 > quoted and plain > reported > quoted


def test_context_does_not_cross_quote_line_or_document_boundaries(frame):
    texts = (
        '"fine" idiot "fine"',
        'a 5" disk you\nidiot\n" said',
        'you said "',
        "idiot",
        '" you',
        '" idiot',
    )
    scored = score_toxicity(
        frame("doc_id long, text string", *enumerate(texts)).coalesce(1),
        PREDEFINED_MODEL,
    ).collect()
    assert [mention.evidence for row in scored for mention in row.mentions] == [1.0] * 4


def test_trained_model_detects_unseen_misspellings_without_false_positives(
    cluttered, scan
):
    rng = random.Random(0)
    insults = ["blockhead", "dimwit", "numbskull", "twerp"]

    def make_text(injected_terms):
        tokens = [
            *words(rng, 60),
            "twerk",
            *(rng.choices(injected_terms, k=3) if injected_terms else []),
        ]
        return " ".join(rng.sample(tokens, len(tokens)))

    duplicate_text = make_text(insults) + " an innocent bystander"
    examples = [
        (make_text(insults * toxic), toxic)
        for toxic in [True, False, False, False] * 60
    ] + [(duplicate_text, True)] * 30
    model = train_toxicity_model(
        cluttered(EXAMPLE_SCHEMA, *examples, (None, True), ("no label", None))
    )
    assert {term.word for term in model.terms if term.weight > 0.9} == set(insults)
    assert not {"twerk", "innocent", "bystander"} & {
        term.word for term in model.terms if term.weight
    }

    terms_per_doc = [insults, ["bl0ckhead", "dimwitt", "numskul"], []] * 20
    assert [
        row.score >= 0.5 for row in scan(model, *map(make_text, terms_per_doc))
    ] == list(map(bool, terms_per_doc))


def test_word_form_seen_once_is_learned_if_stem_is_toxic(frame):
    rng = random.Random(1)
    forms = [*["blockhead"] * 9, "blockheadedness bystander"]
    examples = [(f"{generate_random_text(rng, 20)} {form}", True) for form in forms] + [
        (generate_random_text(rng, 20), False) for _ in range(90)
    ]
    learned_words = {
        term.word
        for term in train_toxicity_model(frame(EXAMPLE_SCHEMA, *examples)).terms
    }
    assert "blockheadedness" in learned_words and "bystander" not in learned_words


def test_training_handles_non_toxic_fuzzy_match_exceeding_max_term_length(frame):
    rng = random.Random(2)
    longest_term = "x" * MAX_TERM_LETTERS
    examples = [
        (f"{generate_random_text(rng, 20)} {longest_term}", True) for _ in range(20)
    ] + [(f"a {longest_term}y", False)] * 2
    examples += [(generate_random_text(rng, 20), False) for _ in range(180)]
    assert (
        train_toxicity_model(frame(EXAMPLE_SCHEMA, *examples)).terms[0].word
        == longest_term
    )


def test_finds_term_at_end_of_long_text(scan):
    assert (
        scan(PREDEFINED_MODEL, "word " * 100_000 + "idiot")[0].mentions[0].position
        == 100_000
    )


def test_edge_case_rows_score_zero(documents):
    assert_same_rows(
        score_toxicity(documents(*EDGE_CASE_ROWS), PREDEFINED_MODEL),
        [(doc_id, 0.0, []) for doc_id, _ in EDGE_CASE_ROWS],
    )


def test_insufficient_training_data_and_empty_input(frame, documents, scan):
    assert (
        train_toxicity_model(frame(EXAMPLE_SCHEMA), PREDEFINED_MODEL.terms)
        == PREDEFINED_MODEL
    )
    empty_model = train_toxicity_model(frame(EXAMPLE_SCHEMA, ("a", True), ("a", False)))
    assert scan(empty_model, "a idiot")[0].score == 0
    assert score_toxicity(documents(), PREDEFINED_MODEL).isEmpty()
