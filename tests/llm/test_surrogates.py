"""Tests for PII pseudonymization. All names, addresses and numbers are synthetic."""

import ipaddress
import re
from collections import Counter
from itertools import batched, product
from random import Random

import pytest
import regex

from postwright.llm import queries
from postwright.llm.identifiers import draw_value, find_identifiers, lay_out
from postwright.llm.names import FEMALE, MALE, SCRIPTS, find_names
from postwright.llm.surrogates import replace_personal_data
from tests.llm import corpus
from tests.llm.corpus import collect_by_id, make_documents, make_document_rows

KEY = b"made-up key"
IDENTIFIERS = {
    "Jo.Doe-7@mail.example.com": "email",
    "éa.34@mail7.example.com": "email",
    "почта@пример.example": "email",
    "+1 (017) 555-0113": "phone",
    "+44 20 7946 0958": "phone",
    "202.555.0147": "phone",
    "192.0.2.17": "ipv4",
    "2001:0db8:0:0:0:ff00:42:8329": "ipv6",
    "2001:db8::8a2e:7334": "ipv6",
    "020 7946 0958": "phone",
    "4111 1111 1111 1111": "card",
    "0759539412582376": "card",
    "000-12-3456": "ssn",
    "GB82 WEST 1234 5698 7654 32": "iban",
}


def format_signature(text: str) -> str:
    for char_class, placeholder in (
        (r"\p{Lu}", "A"),
        (r"[\p{Latin}&&\p{Ll}]", "a"),
        (r"\p{Cyrillic}", "я"),
        (r"\d", "0"),
    ):
        text = regex.sub(char_class, placeholder, text, flags=regex.V1)
    return text


def replace_in_texts(spark, *texts: str, key: bytes = KEY) -> list[str]:
    return collect_by_id(
        replace_personal_data(make_documents(spark, make_document_rows(*texts)), key),
        "text",
    )


@pytest.mark.parametrize("mention", IDENTIFIERS)
def test_surrogate_preserves_kind_format_and_script(mention):
    (identifier,) = find_identifiers(f"😀\nSee {mention}, please.")
    assert (identifier.kind, identifier.start, identifier.end) == (
        IDENTIFIERS[mention],
        6,
        6 + len(mention),
    )
    assert lay_out(identifier.value, identifier.layout) == mention
    value = draw_value(identifier.kind, identifier.shape, 0, Random(1))
    surrogate = lay_out(value, identifier.layout)
    assert surrogate != mention and format_signature(surrogate) == format_signature(
        mention
    )
    assert [(match.kind, match.value) for match in find_identifiers(surrogate)] == [
        (identifier.kind, value)
    ]


def test_credential_span_excludes_label_and_surrogate_stays_hexadecimal():
    (identifier,) = find_identifiers('access_token = "00c0ffee11"')
    assert (identifier.kind, identifier.start, identifier.end) == ("credential", 16, 26)
    assert re.fullmatch(
        "[0-9a-f]{10}", draw_value(identifier.kind, identifier.shape, 0, Random(1))
    )


def test_check_digits_are_valid():
    card = [int(digit) for digit in draw_value("card", "0" * 16, 0, Random(2))]
    assert (
        sum(card[1::2]) + sum(sum(divmod(2 * digit, 10)) for digit in card[::2])
    ) % 10 == 0
    iban = draw_value("iban", "DE" + "0" * 20, 0, Random(2))
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def test_ordinary_numbers_and_words_are_not_detected_as_pii():
    text = "On 2024-01-30 at 12:30:45, version 1.2.3.4.5 of a Public License had 1,234,567 users: 3.14159265358979."
    assert not list(find_identifiers(text)) and not list(find_names(text))


def test_identifier_variants_share_one_key_dependent_surrogate(spark):
    texts = [
        "(202) 555-0147",
        "+1 202-555-0147",
        "jo@mail.example",
        "Mail JO@MAIL.EXAMPLE.",
    ]
    national, international, lower, upper = replaced = replace_in_texts(spark, *texts)
    assert "1" + re.sub(r"\D", "", national) == re.sub(r"\D", "", international)
    assert upper == f"Mail {lower.upper()}."
    assert replace_in_texts(spark, *texts[::-1]) == replaced[::-1]
    assert (
        len({*texts, *replaced, *replace_in_texts(spark, *texts, key=b"another")}) == 12
    )


def test_surrogates_stay_unique_and_disjoint_from_originals_when_format_is_exhausted(
    spark,
):
    addresses = [".".join(octets) for octets in product("12345", *["123456789"] * 3)]
    surrogates = set(replace_in_texts(spark, *addresses))
    assert len(surrogates) == len(addresses) and surrogates.isdisjoint(addresses)
    assert all(map(ipaddress.ip_address, surrogates))


def test_names_preserve_gender_script_and_coreference(spark):
    text = "Mary Quill met John Quill and Mr. Vane . QUILL told Mary : Ольга Перова"
    (
        mary,
        quill,
        _,
        john,
        second_quill,
        _,
        title,
        vane,
        _,
        upper_quill,
        _,
        second_mary,
        _,
        olga,
        perova,
    ) = replace_in_texts(spark, text)[0].split()
    assert (second_quill, upper_quill, second_mary, title) == (
        quill,
        quill.upper(),
        mary,
        "Mr.",
    )
    assert len({mary, quill, john, vane, olga, perova} - set(text.split())) == 6
    cyrillic, _, latin = (script.given_names for script in SCRIPTS)
    assert (
        mary in latin[FEMALE].split()
        and john in latin[MALE].split()
        and olga in cyrillic[FEMALE].split()
    )
    assert perova.endswith("ова")


def test_names_stay_distinct_when_name_pool_is_exhausted(spark):
    given_names = SCRIPTS[-1].given_names[FEMALE].split()
    surrogates = re.findall(
        r"\w+",
        *replace_in_texts(spark, ", ".join(f"{name} Quill" for name in given_names)),
    )
    assert (
        len(set(surrogates[::2]) - set(given_names)) == len(given_names)
        and len(set(surrogates[1::2])) == 1
    )


def test_names_stay_distinct_and_coreferent_across_documents(spark):
    surnames = ["Q" + "".join(letters) for letters in product("abcdefg", repeat=3)]
    texts = [f"Mr. {surname}" for surname in surnames] + [
        f"Dr. Mary {surname}" for surname in surnames
    ]
    surrogates = [text.split()[-1] for text in replace_in_texts(spark, *texts)]
    assert surrogates[: len(surnames)] == surrogates[len(surnames) :]
    assert len(set(surrogates) - set(surnames)) == len(surnames)


def test_surrogate_name_does_not_collide_with_words_in_the_document(spark):
    other_names = [
        name for name in SCRIPTS[-1].given_names[MALE].split() if name != "John"
    ]
    john, _, *unchanged = re.findall(
        r"\w+", *replace_in_texts(spark, "John Quill: " + ", ".join(other_names))
    )
    assert unchanged == other_names and john.endswith("rick")


def test_name_used_for_both_genders_gets_neutral_surrogate(spark):
    female_surrogate, male_surrogate = (
        text.split()[1]
        for text in replace_in_texts(spark, "Ms. Alex Quill", "Mr. Alex Vane")
    )
    assert female_surrogate == male_surrogate and female_surrogate.endswith("ley")


# None of these names appear in the operator's built-in name lists.
UNLISTED_NAMES = [
    *(
        "Kevin Miller",
        "Jessica Brown",
        "Wei Zhang",
        "Fatima Okafor",
        "Siobhan O'Dwyer",
        "Ragnhild van Aalst",
    ),
    *(
        "Tariq J. Haddad",
        "Noor Anne Smith-Jones",
        "Zoë McTavish",
        "Тимур Хакимов",
        "Θάλεια Ρούσσου",
        "Duc Nguyễn",
    ),
]
SENTENCES = [
    "{} signed it.",
    "Yesterday {} was late.",
    "Please write to {}, who knows.",
    "Regards,\n{}",
    "Seen ({}).",
]


@pytest.mark.parametrize("sentence", SENTENCES)
def test_unlisted_names_are_candidates_in_any_sentence_position(sentence):
    for name in UNLISTED_NAMES:
        expected = [
            word.lower()
            for word in name.split()
            if word[0].isupper() and word[-1] != "."
        ]
        assert [part.word for part in find_names(sentence.format(name))] == expected


def test_name_mapping_is_one_to_one_across_the_corpus(spark):
    """Each token of an injected name maps to one unique surrogate everywhere; all other tokens are unchanged."""
    rng = Random(5)
    synthetic_words = (
        corpus.prose(1000 + n, 3).replace(" ", "").title() for n in range(400)
    )
    names = [
        *UNLISTED_NAMES,
        *map(" ".join, batched(synthetic_words, 2)),
        "Mr. van der Berg",
        "Mr. Quillfeather",
    ]
    texts = [
        f"{corpus.prose(n, 20)}.\n{rng.choice(SENTENCES).format(name)}"
        for n, name in enumerate(names)
    ]
    texts += [f"{name.split()[-1]} was absent." for name in names]
    tokenize = regex.compile(r"\w+(?:['-]\w+)*").findall
    token_pairs = set(
        zip(
            tokenize(" ".join(texts)),
            tokenize(" ".join(replace_in_texts(spark, *texts))),
            strict=True,
        )
    )
    name_tokens = {
        word for name in names for word in tokenize(name) if word[0].isupper()
    } - {"Mr", "J"}
    assert sorted(old for old, new in token_pairs if old != new) == sorted(name_tokens)
    assert (
        len({old for old, _ in token_pairs})
        == len({new for _, new in token_pairs})
        == len(token_pairs)
    )


def test_corpus_usage_distinguishes_names_from_common_words_and_places(spark):
    with_names = [
        "Luckily Jessica Brown came, and Brown stayed.",
        "We met Tarquin Oslo.",
    ]
    without_names = [
        "Brown bread is luckily brown, and luckily brown rice is brown.",
        "See Brown Bread for more.",
    ]
    without_names += [
        "Ask the Morning Herald or Acme Corp.",
        *(f"Oslo has {n} parks." for n in range(30)),
    ]
    first, second, *unchanged = replace_in_texts(spark, *with_names, *without_names)
    assert unchanged == without_names and first.startswith("Luckily ")
    assert not re.search("Jessica|Brown|Tarquin|Oslo", first + second)


def test_gender_is_inferred_from_pronoun_and_email_takes_precedence_over_embedded_name(
    spark,
):
    (text,) = replace_in_texts(
        spark,
        "Fatima Okafor said that she reads fatima.okafor@mail.example and Okafor@mail.example",
    )
    assert text.split()[0] in SCRIPTS[-1].given_names[FEMALE].split()
    assert (
        format_signature(text.split()[-1]) == format_signature("Okafor@mail.example")
        and "Okafor" not in text
    )


@pytest.mark.parametrize(
    "user, script",
    [("राम", "Devanagari"), ("سلمى", "Arabic"), ("민준", "Hangul"), ("李", "Han")],
)
def test_email_surrogate_preserves_unicode_script(user, script):
    (identifier,) = find_identifiers(f"{user}@mail.example")
    surrogate = draw_value(identifier.kind, identifier.shape, 0, Random(1)).partition(
        "@"
    )[0]
    assert surrogate != user and regex.fullmatch(
        rf"\p{{{script}}}{{{len(user)}}}", surrogate
    )


def test_credential_is_matched_in_full_and_timestamp_is_not_detected_as_card():
    (identifier,) = find_identifiers(
        "At 1700000000000 the password=hunter22.extra-secret-tail."
    )
    assert identifier.value == "hunter22.extra-secret-tail"


def test_edge_case_rows_and_empty_input(spark):
    rows = corpus.check_passthrough(
        replace_personal_data(corpus.make_edge_case_documents(spark, "replaced"), KEY)
    )
    assert Counter(row.text for row in rows) == Counter(
        row.get("text") for row in corpus.EDGE_CASE_ROWS
    )
    assert replace_personal_data(make_documents(spark, []), KEY).isEmpty()
    first, second = replace_in_texts(spark, *[f"{corpus.LONG_TEXT} 192.0.2.1"] * 2)
    assert (
        first == second
        and first.startswith(corpus.LONG_TEXT)
        and not first.endswith("192.0.2.1")
    )


def test_query_replaces_only_pii_in_sample_data(spark, sample_tables, caplog):
    pii_pattern = re.compile(
        r"\S+@\S+\w|\(\d{3}\) \d{3}-\d{4}|\b\d{16}\b|\b[0-9a-fA-F]{40}\b|\b\d+\.\d+\.\d+\.\d+\b"
    )
    docs_by_id = corpus.read_rows(sample_tables)
    for row in queries.surrogate_texts(spark, sample_tables).collect():
        original = docs_by_id.pop(row.doc_id)["text"]
        mentions = pii_pattern.findall(original)
        assert row.n_replaced == len(mentions) and len(row.text) == len(original)
        assert (
            not any(mention in row.text for mention in mentions)
            if mentions
            else row.text == original
        )
    assert not docs_by_id and "public trial key" in caplog.text
