"""Token ids against an independent tokenizer, and pseudonyms that keep their format."""

import datetime
import os
import random
import re

import pytest
import tiktoken

from labflow.llm import byte_bpe, pseudonyms
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))


def test_encoding_equals_another_tokenizer_and_decodes(spark, ranks):
    rng = random.Random(3)
    letters = "aeiou nrst\néüß中文\U0001f600'0123,.  \t"
    texts = ["".join(rng.choices(letters, k=rng.randint(1, 300))) for _ in range(200)]
    texts += [None, "", " ", "a" * 20_000, " " * 3000 + "x", "<|endoftext|>", "it's WE'LL don’t", "\x00\x01", "ab" * 7000]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, ids string")
    tokens = docs.select("text", byte_bpe.encode(F.col("text"), ranks).alias("tokens"))
    rows = tokens.select("text", "tokens", byte_bpe.decode(F.col("tokens"), ranks).alias("decoded")).collect()
    other = tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t.encode("latin-1"): r for t, r in ranks.items()}, special_tokens={}
    )
    assert len(rows) == len(texts)
    for row in rows:
        assert row.tokens == other.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_digests_of_odd_rows_and_an_empty_table(spark, ranks):
    docs = spark.createDataFrame([(None, None), (1, ""), (1, "")], "doc_id long, text string")
    digests = byte_bpe.token_digests(docs, ranks)
    assert [r.n_tokens for r in digests.collect()] == [0, 0, 0]
    assert digests.select("ids_sha256", "decoded_sha256").distinct().count() == 1
    assert byte_bpe.token_digests(docs.limit(0), ranks).count() == 0


def test_permutation_is_one_to_one():
    for size in (1, 2, 10, 97, 1000):
        assert sorted(pseudonyms.permuted(v, size, b"k") for v in range(size)) == list(range(size))
    even = lambda v: v % 2 == 0
    assert sorted(pseudonyms.permuted(v, 100, b"k", even) for v in range(0, 100, 2)) == list(range(0, 100, 2))


# Made-up personal data: published test numbers for cards and accounts, reserved names and addresses.
PERSONAL = {
    "card": ("4111 1111 1111 1111", r"4\d{3}( \d{4}){3}"),
    "account": ("GB82 WEST 1234 5698 7654 32", r"GB\d\d [A-Z]{4} \d{4} \d{4} \d{4} \d\d"),
    "date": ("1984-02-29", r"\d{4}-\d\d-\d\d"),
    "address": ("192.0.2.17", r"\d+(\.\d+){3}"),
    "email": ("jo.doe7@example.org", r"[a-z]{2}\.[a-z]{3}\d@[a-z]{7}\.org"),
    "social": ("078-05-1120", r"\d{3}-\d\d-\d{4}"),
    "phone": ("+1 555-010-9999", r"\+1 \d{3}-\d{3}-\d{4}"),
}


@pytest.mark.parametrize("kind", PERSONAL)
def test_pseudonyms_keep_the_format_and_link_documents(kind):
    value, form = PERSONAL[kind]
    new, kinds = pseudonyms.pseudonymised(f"see {value}.", b"k")
    again, _ = pseudonyms.pseudonymised(f"other text: {value}, {value}", b"k")
    found = new.removeprefix("see ").removesuffix(".")
    assert kinds == [kind] and found != value and re.fullmatch(form, found)
    assert again == f"other text: {found}, {found}"
    assert pseudonyms.pseudonymised(f"see {value}.", b"another key")[0] != new


# Made-up surroundings of a published test number.
@pytest.mark.parametrize("before,after,others", [
    ("", " 12/27", []), ("", " 123", []), ("", " 12/27 123", []), ("", " 97.51.17.173", ["address"]), ("", " 7 05/12/2024", ["date"]), ("12 ", "", []), ("123 4567 ", "", []),
])
def test_card_numbers_are_found_beside_other_digits(before, after, others):
    card = "4111 1111 1111 1111"
    alone, _ = pseudonyms.pseudonymised(card, b"k")
    new, kinds = pseudonyms.pseudonymised(f"{before}{card}{after}", b"k")
    assert alone != card and new.startswith(before + alone) and kinds == ["card", *others]
    assert (new == before + alone + after) == (not others)


def test_an_address_after_digits_that_are_no_card_is_replaced():
    new, kinds = pseudonyms.pseudonymised("4111 1111 1111 1112 97.51.17.173", b"k")
    assert kinds == ["address"] and new.startswith("4111 1111 1111 1112 ") and not new.endswith("97.51.17.173")


def test_pseudonyms_stay_valid():
    rng = random.Random(1)
    for _ in range(200):
        body = "5" + "".join(rng.choices("0123456789", k=14))
        (card, kinds) = pseudonyms.pseudonymised(body + pseudonyms.check_digit(body), b"k")
        assert kinds == ["card"] and pseudonyms.check_digit(card[:-1]) == card[-1]
        day = datetime.date.fromordinal(rng.randint(pseudonyms.FIRST_DAY, pseudonyms.LAST_DAY))
        datetime.date.fromisoformat(pseudonyms.pseudonymised(day.isoformat(), b"k")[0])


def test_numbers_that_fail_their_check_and_odd_texts_stay(spark):
    texts = [None, "", "no data here", "4111 1111 1111 1112", "2023-02-30", "300.1.1.1", "version 1.2.3", "x" * 100_000 + "@"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", pseudonyms.with_pseudonyms(F.col("text"), "k").alias("new")).collect()
    assert [r.new.text for r in rows] == texts
    assert all(r.new.kinds == [] for r in rows)


def test_a_phone_number_is_linked_however_it_is_written():
    # Made-up numbers and dates.
    new = lambda text: pseudonyms.pseudonymised(text, b"key")[0]
    digits = lambda text: "".join(c for c in new(text) if c.isdigit())
    same = ["+1 555-010-9999", "+15550109999", "+1 (555) 010-9999", "+1.555.010.9999"]
    assert len({digits(text) for text in same}) == 1 and digits(same[0])[0] == "1"
    assert digits("+49 30 1234567") == digits("+49301234567") != "49301234567"
    for text in ["0171 1234567", "01 23 45 67 89", "030/1234567", "3/4/1985", "5.6.1990", "+351 21 123 4567"]:
        assert new(f"am {text} um") != f"am {text} um"
    for text in ["1 000 000", "12 34 56 78", "3.14", "1/2", "2024", "v1.2.3", "10.5 kg", "0 1 2 3 4 5 6 7 8 9", "page 100 200"]:
        assert new(text) == text


def test_pseudonyms_of_odd_tables(spark):
    # A made-up address in a very long text, repeated rows and a column with a name of the result.
    text = "word " * 100_000 + "jo@mail.example"
    docs = spark.createDataFrame([(1, text, "x"), (1, text, "x"), (2, "", None), (3, None, None)], "doc_id long, text string, kinds string")
    done = docs.select("doc_id", "kinds", pseudonyms.with_pseudonyms(F.col("text"), "key").alias("new"))
    rows = done.select("doc_id", "new.text", "new.kinds").collect()
    assert sorted((r.doc_id, len(r.text or ""), len(r.kinds)) for r in rows) == [(1, len(text), 1), (1, len(text), 1), (2, 0, 0), (3, 0, 0)]
    assert len({r.text for r in rows if r.doc_id == 1}) == 1 and done.limit(0).count() == 0
