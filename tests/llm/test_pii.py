"""Tests for PII detection and pseudonymisation. All names, numbers and credentials here are synthetic."""

import re
from collections import Counter
from itertools import product

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from farelake.llm import queries
from farelake.llm.batches import BATCH_BYTES
from farelake.llm.pii import entities, names
from farelake.llm.pii.entities import find_mentions
from farelake.llm.pii.replacement import assign_surrogates, replace_personal_data
from farelake.llm.pii.surrogates import generate_surrogate, format_surrogate
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    table,
    collect_multiset,
    with_conflicting_columns,
)

KEY = b"made up for the tests"
PII_CASES = [
    ("email", "mail {}.", "Jo.Doe+7@mail4.example.com"),
    ("email", "{}", "почта@пример.example"),
    ("phone", "call +1 {} 12 times", "(212) 555-0134"),
    ("phone", "{},", "212.555.0134"),
    ("phone", "+49 {}", "30 5550 1234"),
    ("phone", "{}", "٢١٢-٥٥٥-٠١٣٤"),
    ("card", "pay {}!!", "4111 1111 1111 1111"),
    ("card", "{}", "378282246310005"),
    ("iban", "to {} today", "GB82 WEST 1234 5698 7654 32"),
    ("ssn", "{}", "987-65-4320"),
    ("ipv4", "from {}.", "203.0.113.42"),
    ("secret", 'TOKEN = "{}"', "x7Kq-92mPz4Lw"),
    ("secret", "AKIA{}", "MADEUP0123456789"),
    ("street_address", "lives at {}, upstairs", "418B Mary Quillon Road"),
    ("street_address", "au {}.", "12, rue de la Brumelle"),
    ("street_address", "in der {} wohnt", "Quillonstraße 7a"),
    ("street_address", "{}", "Ida-Quillon-Allee 140"),
    ("street_address", "en la {} y", "Calle del Brumal, 25"),
]
NON_PII_TEXTS = [
    "version 1.2.3.4.5, 999.1.1.1 and 127.0.0.1",
    "order 4111111111111112 at 1700000000000 on 2026-01-31, 12:30:45",
    "the token: something, a@b, pi is 3.4111111111111111",
    "Mary had a lamb. Smith is a trade. Herr. Der New York",
    "Wall Street fell 12 points, 3 miles down the road, Der Weg 2, la calle 5, une rue Longue",
]


def get_format_mask(text):
    return re.sub(
        r"\d",
        "9",
        "".join("A" if c.isupper() else "a" if c.isalpha() else c for c in text),
    )


def get_unicode_scripts(text):
    return {names.get_script(character) for character in text if character.isalnum()}


@pytest.mark.parametrize(("kind", "context", "mention"), PII_CASES)
def test_surrogate_preserves_kind_format_and_script(kind, context, mention):
    text = context.format(mention)
    (detected,) = find_mentions(text)
    assert (detected.kind, text[detected.start : detected.end]) == (kind, mention)
    assert pc.match_substring_regex(
        pa.array([text]), entities.build_prefilter_pattern(names.GIVEN_NAMES)
    )[0].as_py()

    surrogate = format_surrogate(
        generate_surrogate(KEY, kind, detected.value, 0), kind, mention
    )
    assert surrogate != mention and (
        get_format_mask(surrogate),
        get_unicode_scripts(surrogate),
    ) == (get_format_mask(mention), get_unicode_scripts(mention))
    assert [
        redetected.kind for redetected in find_mentions(context.format(surrogate))
    ] == [kind]
    assert surrogate != format_surrogate(
        generate_surrogate(b"another key", kind, detected.value, 0), kind, mention
    )


@pytest.mark.parametrize("text", NON_PII_TEXTS)
def test_no_false_positives_on_non_pii_text(text):
    assert find_mentions(text) == []


@pytest.mark.parametrize("attempt", [0, 5, 20])
def test_family_name_surrogates_preserve_script_and_gendered_suffix(attempt):
    assert generate_surrogate(KEY, names.FAMILY, "петрова", attempt).endswith("а")
    assert generate_surrogate(KEY, names.FAMILY, "петров", attempt).endswith(("в", "н"))
    assert generate_surrogate(KEY, names.FAMILY, "παπαδάκης", attempt).endswith("ς")


def test_surrogates_are_consistent_across_documents_and_formats(spark):
    texts = [
        "Mary Quillon met John Quillon. Ms. Quillon said MARY",
        "Ольга Петрова и Иван Петров",
        "王芳女士 说 王芳 很好",
        "+1 (212) 555-0134 or 212-555-0134, Jo@Example.com or jo@example.com, 2001:db8::7",
        "Dr. Quillon 212.555.0134",
    ]
    replaced = dict(
        replace_personal_data(
            table(spark, enumerate(texts)), KEY, report=False
        ).collect()
    )
    female_name, family_name, male_name = re.fullmatch(
        r"(\w+) (\w+) met (\w+) \2\. Ms\. \2 said \w+", replaced[0]
    ).groups()
    assert replaced[0].endswith(female_name.upper()) and not {
        female_name,
        family_name,
        male_name,
    } & {"Mary", "Quillon", "John"}
    assert (
        names.GIVEN_NAMES[female_name.lower()],
        names.GIVEN_NAMES[male_name.lower()],
    ) == (names.FEMALE, names.MALE)
    female_name, _, _, male_name, _ = replaced[1].lower().split()
    assert get_unicode_scripts(replaced[1]) == {names.CYRILLIC}
    assert (names.GIVEN_NAMES[female_name], names.GIVEN_NAMES[male_name]) == (
        names.FEMALE,
        names.MALE,
    )
    full_name = re.fullmatch(r"(\w\w)女士 说 \1 很好", replaced[2])[1]
    assert full_name[0] != "王" and full_name[1] in names.HAN_CHARACTERS[names.FEMALE]
    *phone_parts, mixed_case_email, lowercase_email, ipv6_address = re.fullmatch(
        r"\+1 \((\d+)\) (\d+)-(\d+) or \1-\2-\3, (\S+) or (\S+), (2001:\w{3}::\w)",
        replaced[3],
    ).groups()
    assert (
        mixed_case_email != lowercase_email
        and mixed_case_email.lower() == lowercase_email != "jo@example.com"
        and ipv6_address != "2001:db8::7"
    )
    assert replaced[4] == f"Dr. {family_name} {'.'.join(phone_parts)}"


def test_street_address_surrogates_are_consistent_and_distinct(spark):
    texts = ["to 7 Quillon Lane.", "from 7 Quillon Lane and 9 Quillon Lane"]
    replaced = dict(
        replace_personal_data(
            table(spark, enumerate(texts)), KEY, report=False
        ).collect()
    )
    first_address, second_address = re.fullmatch(
        r"from ([1-9] \w{7} Lane) and ([1-9] \w{7} Lane)", replaced[1]
    ).groups()
    assert (
        replaced[0] == f"to {first_address}."
        and first_address != second_address
        and "Quillon" not in replaced[1]
    )


def test_surrogates_are_unique_in_small_value_spaces(spark):
    rows = [("ipv4", ".".join(octets)) for octets in product(*["123456789"] * 3, "12")]
    rows += [
        (names.FEMALE, name) for name in names.NAMES[names.LATIN, names.FEMALE].split()
    ]
    entities_df = table(spark, rows * 2, "kind string, value string")
    surrogates = {
        row.value: row.surrogate
        for row in assign_surrogates(entities_df, KEY).collect()
    }
    assert (
        len(set(surrogates.values())) == len(surrogates) == len(rows)
        and not surrogates.keys() & surrogates.values()
    )
    reordered_df = assign_surrogates(
        table(spark, rows[::-1], "kind string, value string"), KEY
    )
    assert {row.value: row.surrogate for row in reordered_df.collect()} == surrogates


def test_handles_edge_case_rows_and_skewed_entity(spark, as_if_large):
    pii_rows = [
        (None, "🙂 a@example.com"),
        (None, "b@example.com"),
        (1, "🙂 a@example.com"),
        (1, "🙂 a@example.com"),
    ]
    rows = [
        *((1, text) for text in EDGE_CASE_TEXTS),
        *pii_rows,
        (2, "a@example.com " * 5_000),
    ]
    actual = replace_personal_data(
        with_conflicting_columns(table(spark, rows), "n_replaced"), KEY
    ).collect()
    assert preserves_conflicting_columns(actual)
    assert Counter(row.text for row in actual if not row.n_replaced) == Counter(
        EDGE_CASE_TEXTS
    )
    word_counts = Counter(
        word
        for row in actual
        if row.replaced_kinds == ["email"]
        for word in row.text.split()
    )
    assert sorted(word_counts.values()) == [1, 3, 5_003] and not any(
        "example" in word for word in word_counts
    )


def test_scans_every_slice_of_large_batch(spark):
    filler = "word " * (BATCH_BYTES // 50)
    documents_df = table(
        spark, [(i, f"{filler}user{i}@example.com") for i in range(40)]
    ).coalesce(1)
    replaced_df = replace_personal_data(documents_df, KEY).selectExpr(
        "n_replaced", "contains(text, 'example')", "left(text, 9)"
    )
    assert collect_multiset(replaced_df) == {(1, False, "word word"): 40}


def test_empty_input_returns_no_rows(spark):
    assert replace_personal_data(table(spark, []), KEY).collect() == []


def test_query_replaces_pii_and_preserves_non_pii_documents(
    spark, samples, sample_texts
):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+|\b[0-9a-fA-F]{40}\b"
    )
    replaced = dict(
        queries.pseudonymised_documents(spark, samples)
        .select("doc_id", "text")
        .collect()
    )
    originals = {
        value for text in sample_texts.values() for value in pii_pattern.findall(text)
    }
    surrogates = {
        value for text in replaced.values() for value in pii_pattern.findall(text)
    }
    assert (
        originals and len(surrogates) == len(originals) and not originals & surrogates
    )
    assert all(
        replaced[doc_id] == text
        for doc_id, text in sample_texts.items()
        if not re.search(r"\d\d|@", text)
    )
