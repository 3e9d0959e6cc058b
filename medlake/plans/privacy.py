"""Reversible pseudonyms for personal document numbers.

A value is replaced by the lower-case hex of its AES-128-CBC encryption
(zero IV, PKCS#7 padding) under a key text zero-padded to 16 bytes.  The
same value gives the same pseudonym in every table, so pseudonymised
tables still join, and the key holder can decrypt.  Both directions run
on Spark's built-in AES functions, inside whole-stage code generation.
The key is a parameter only: it is never written to any output, and printed plans show
``*********(redacted)`` in its place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_ZERO_IV = bytes(16)

#: Identifier columns pseudonymised in each staging table.
IDENTIFIER_COLUMNS = {
    "appointments": ("doc_paciente", "cod_doc_medico"),
    "visits": ("doc_paciente", "dni_medico"),
    "attentions": ("doc_paciente",),
    "shifts": ("perasisdocidennum",),
}


#: How a plan prints a key or an initial vector: 16 bytes in hexadecimal.
_PRINTED_KEY = r"(?i)(0x|X')[0-9a-f]{32}\b'?"


def hide_keys(spark: SparkSession) -> None:
    """Have Spark redact keys wherever this session prints a plan, besides what it redacts already."""
    setting = "spark.sql.redaction.string.regex"
    present = spark.conf.get(setting, None) or spark.conf.get("spark.redaction.string.regex", None)
    if not present:
        spark.conf.set(setting, _PRINTED_KEY)
    elif _PRINTED_KEY not in present:
        spark.conf.set(setting, f"{present}|{_PRINTED_KEY}")


def _key_bytes(key: str) -> bytes:
    raw = key.encode("utf-8")
    if len(raw) > 16:
        raise ValueError("the pseudonym key must fit in 16 bytes")
    return raw.ljust(16, b"\0")


def encrypt_text(c: str | Column, key: str) -> Column:
    """Hex pseudonym of a text; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    sealed = F.aes_encrypt(c.cast("binary"), F.lit(_key_bytes(key)), F.lit("CBC"), F.lit("PKCS"),
                           F.lit(_ZERO_IV))
    # Spark puts the IV in front of the cipher text; the pseudonym is the cipher text alone.
    return F.lower(F.hex(F.substring(sealed, 17, 1 << 30)))


def decrypt_text(c: str | Column, key: str) -> Column:
    """The original text of a pseudonym; NULL when it is not hex or does not decrypt."""
    c = F.col(c) if isinstance(c, str) else c
    h = F.trim(c)
    cipher = F.when(h.rlike("^([0-9a-fA-F]{32})+$"), F.unhex(h))
    plain = F.try_aes_decrypt(F.concat(F.lit(_ZERO_IV), cipher), F.lit(_key_bytes(key)),
                              F.lit("CBC"), F.lit("PKCS"))
    return F.when(F.try_validate_utf8(plain).isNotNull(), plain.cast("string"))


def pseudonymize(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """``df`` with the listed columns replaced by their pseudonyms; other columns unchanged."""
    hide_keys(df.sparkSession)
    wanted = set(columns)
    return df.select(*[encrypt_text(c, key).alias(c) if c in wanted else F.col(c)
                       for c in df.columns])


def pseudonymize_tables(tables: Mapping[str, DataFrame], key: str,
                        columns: Mapping[str, Sequence[str]] = IDENTIFIER_COLUMNS
                        ) -> dict[str, DataFrame]:
    """Every table with its identifier columns pseudonymised under the same key."""
    return {name: pseudonymize(df, columns[name], key) for name, df in tables.items()}


def reidentify(df: DataFrame, column: str, key: str, keep: Sequence[str] = ()) -> DataFrame:
    """Original values beside the pseudonyms, with ``error`` set where decryption failed."""
    hide_keys(df.sparkSession)
    original = decrypt_text(column, key)
    return df.select(*keep, column, original.alias(f"{column}_original"),
                     (F.col(column).isNotNull() & original.isNull()).alias("error"))
