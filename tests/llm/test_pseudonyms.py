from __future__ import annotations

import datetime
import ipaddress
import re

import pytest
from pyspark.sql.functions import col, lit

from kerbside.llm.feistel import Feistel
from kerbside.llm.pseudonyms import pseudonymize, depseudonymize
from tests.llm.corpora import documents, uses_python_workers, with_conflicting_columns

# All numbers, addresses and keys here are synthetic test data.
KEY = "test key"
VALID_PII = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "667-12-3456": "social_security",
    "192.0.2.45": "ip_address",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "Zoé.doe-42@mail.example.com": "email",
}
PII_LOOKALIKES = "4111111111111112 DE88370400440532013000 666-12-3456 300.1.2.3 1.2.3.4.5 2023-02-29 v2.0 a@b 12345 "
PII_LOOKALIKES += "ab" * 20
SECRET = 'token = "0123456789abcdef0123456789ABCDEF"'


@pytest.fixture(scope="module")
def rewritten(spark):
    texts = [
        *VALID_PII,
        PII_LOOKALIKES,
        SECRET,
        None,
        "",
        f"{'9' * 100_000} {'x' * 100_000} " + ", ".join(VALID_PII) + ".",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (None, SECRET), (None, SECRET)]),
        ["row", "result"],
    )
    result_df = pseudonymize(docs_df, KEY)
    assert not uses_python_workers(result_df) and result_df.columns == [
        *docs_df.columns,
        "replaced",
    ]
    return docs_df.collect(), result_df.collect()


def test_feistel_network_is_an_invertible_keyed_permutation(spark):
    def apply_cipher(cipher: Feistel, column: str):
        return cipher.permute(col(column), lit([3, 10, 7]), lit("tweak"))

    plaintext_df = spark.range(210).selectExpr(
        "array(int(id % 3), int(id % 10), int(id % 7)) AS plain"
    )
    encrypted_df = plaintext_df.select(
        "plain",
        apply_cipher(Feistel(KEY), "plain").alias("a"),
        apply_cipher(Feistel("b"), "plain").alias("b"),
    )
    rows = encrypted_df.withColumn(
        "back", apply_cipher(Feistel(KEY, inverse=True), "a")
    ).collect()
    assert sorted(row.a for row in rows) == sorted(row.plain for row in rows)
    assert all(row.back == row.plain for row in rows)
    assert sum(row.a in (row.plain, row.b) for row in rows) < 10


def test_pseudonyms_preserve_format_and_pass_validation(rewritten):
    for (original, pii_type), row in zip(VALID_PII.items(), rewritten[1]):
        pseudonym, digits = row.text, re.sub(r"\D", "", row.text)
        assert row.replaced == [pii_type] and pseudonym != original
        assert [(c.isdigit(), c.isupper(), c.isalnum() or c) for c in pseudonym] == [
            (c.isdigit(), c.isupper(), c.isalnum() or c) for c in original
        ]
        if pii_type == "card":
            assert (
                sum(
                    sum(divmod(int(d) * (1 + n % 2), 10))
                    for n, d in enumerate(reversed(digits))
                )
                % 10
                == 0
            )
        if pii_type == "iban":
            assert (
                int(
                    "".join(
                        str(int(c, 36))
                        for c in (pseudonym[4:] + pseudonym[:4]).replace(" ", "")
                    )
                )
                % 97
                == 1
            )
        if pii_type == "ip_address":
            assert str(ipaddress.IPv4Address(pseudonym)) == pseudonym


def test_pseudonyms_are_consistent_across_documents_and_formats(rewritten):
    outputs = {
        before.text: after.text for before, after in zip(*rewritten, strict=True)
    }
    assert (
        outputs["4111 1111 1111 1111"].replace(" ", "") == outputs["4111111111111111"]
    )
    assert re.sub(r"\D", "", outputs["+1 (202) 555-0143"]) == "1" + outputs[
        "202-555-0143"
    ].replace("-", "")
    day = datetime.date.fromisoformat(outputs["2024-02-29"])
    assert (outputs["29.02.2024"], outputs["02/29/2024"]) == (
        f"{day:%d.%m.%Y}",
        f"{day:%m/%d/%Y}",
    )
    assert max(filter(None, outputs.values()), key=len).endswith(
        "x " + ", ".join(outputs[value] for value in VALID_PII) + "."
    )
    assert outputs[SECRET] != SECRET and re.fullmatch(
        r'token = "\d{10}[a-f]{6}\d{10}[A-F]{6}"', outputs[SECRET]
    )


def test_pii_lookalikes_and_empty_texts_are_unchanged(rewritten):
    unchanged = [
        after
        for before, after in zip(*rewritten, strict=True)
        if before.text == after.text
    ]
    expected = [(text, [], "mine") for text in (PII_LOOKALIKES, None, "")]
    assert [(row.text, row.replaced, row.result) for row in unchanged] == expected


def test_depseudonymize_restores_original_texts(spark, rewritten):
    before, after = rewritten
    restored_df = depseudonymize(documents(spark, [row[:2] for row in after]), KEY)
    assert [row.text for row in restored_df.collect()] == [row.text for row in before]
    assert pseudonymize(documents(spark, []), KEY).count() == 0
