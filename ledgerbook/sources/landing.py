"""Delivered CSV files, held as raw lines: encodings, splitting, validation, typing.

The landing table has one row per delivered line: (file_name, line_no, line),
where ``line`` is the raw bytes without the line end and line 1 is the header.
Everything here is column expressions and grouped aggregates over those rows, so
a delivery of any size is decoded, validated and typed in parallel, file by file
only where a decision is per file (its encoding, its acceptance).

Encodings
---------
A file is read in the first of UTF-8, windows-1251, cp1252 and ISO-8859-1 that
decodes all of its bytes.  UTF-8 validity is ``is_valid_utf8``; the single-byte
code pages differ only in bytes 0x80-0xFF, so a line is decoded as ISO-8859-1
(one character per byte) and those 128 characters are translated to the code
page's characters.  windows-1251 leaves only byte 0x98 undefined, cp1252 the
bytes 0x81, 0x8D, 0x8F, 0x90 and 0x9D.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerbook.schemas import MONEY

ENCODINGS = ("utf-8", "windows-1251", "cp1252", "iso-8859-1")


def _high_half(codec: str) -> tuple[str, str]:
    """(source, target) characters translating ISO-8859-1-decoded bytes 0x80-0xFF to
    the characters of a single-byte code page; undefined bytes map to themselves."""
    src, dst = [], []
    for b in range(0x80, 0x100):
        try:
            ch = bytes([b]).decode(codec)
        except UnicodeDecodeError:
            continue
        src.append(chr(b))
        dst.append(ch)
    return "".join(src), "".join(dst)


def _undefined_bytes(codec: str) -> str:
    out = []
    for b in range(0x80, 0x100):
        try:
            bytes([b]).decode(codec)
        except UnicodeDecodeError:
            out.append(chr(b))
    return "".join(out)


CP1251 = _high_half("cp1251")
CP1252 = _high_half("cp1252")
CP1251_UNDEFINED = _undefined_bytes("cp1251")
CP1252_UNDEFINED = _undefined_bytes("cp1252")


def _holds_any(latin1: Column, chars: str) -> Column:
    return F.lit(False) if not chars else \
        latin1.rlike("[" + "".join(f"\\x{{{ord(c):04X}}}" for c in chars) + "]")


def file_encodings(lines: DataFrame) -> DataFrame:
    """One row per file: file_name, encoding (first that decodes every line), lines."""
    latin1 = F.decode(F.col("line"), "ISO-8859-1")
    per_file = lines.groupBy("file_name").agg(
        F.count("*").alias("lines"),
        F.bool_and(F.is_valid_utf8(F.col("line").cast("string"))).alias("utf8"),
        F.bool_and(~_holds_any(latin1, CP1251_UNDEFINED)).alias("cp1251"),
        F.bool_and(~_holds_any(latin1, CP1252_UNDEFINED)).alias("cp1252"))
    enc = (F.when(F.col("utf8"), F.lit(ENCODINGS[0]))
           .when(F.col("cp1251"), F.lit(ENCODINGS[1]))
           .when(F.col("cp1252"), F.lit(ENCODINGS[2]))
           .otherwise(F.lit(ENCODINGS[3])))
    return per_file.select("file_name", enc.alias("encoding"), "lines")


def decode_as(line: Column, encoding: Column) -> Column:
    """Decode raw bytes with the named encoding (one of ``ENCODINGS``)."""
    latin1 = F.decode(line, "ISO-8859-1")
    return (F.when(encoding == ENCODINGS[0], F.decode(line, "UTF-8"))
            .when(encoding == ENCODINGS[1], F.translate(latin1, *CP1251))
            .when(encoding == ENCODINGS[2], F.translate(latin1, *CP1252))
            .otherwise(latin1))


def decoded_lines(lines: DataFrame, detect: bool) -> DataFrame:
    """Lines with a ``text`` column: decoded in each file's encoding when ``detect``,
    else as UTF-8 (NULL where a line isn't).  Adds an ``encoding`` column."""
    if not detect:
        return lines.withColumn("encoding", F.lit(ENCODINGS[0])) \
            .withColumn("text", F.try_validate_utf8(F.col("line").cast("string")))
    # one row per file joined to every line of it; adaptive execution sees the real
    # size of this aggregate once it is materialized and broadcasts it, so a file
    # holding most of the lines is not gathered on one task
    enc = file_encodings(lines).select("file_name", "encoding")
    return lines.join(enc, "file_name").withColumn("text", decode_as(F.col("line"),
                                                                     F.col("encoding")))


# CSV field splitting --------------------------------------------------------------
def split_plain(text: Column, sep: str) -> Column:
    return F.split(text, "\\" + sep if sep in ".|;" else sep, -1)


QUOTED_COMMA = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def split_quoted(text: Column) -> Column:
    """Split on commas outside double quotes; strip the quotes and undouble inner ones."""
    raw = F.split(text, QUOTED_COMMA, -1)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
        F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')).otherwise(f))


# file specs -----------------------------------------------------------------------
@dataclass(frozen=True)
class Field:
    name: str
    kind: str                    # 'date', 'long', 'money', 'text'
    date_format: str | None = None
    not_null: bool = False
    max_chars: int | None = None


@dataclass(frozen=True)
class FileSpec:
    """How one kind of delivered file is split, validated and typed."""
    prefix: str
    target: str
    mode: str                    # 'append' or 'upsert'
    sep: str
    fields: tuple[Field, ...]
    keys: tuple[str, ...] = ()
    detect_encoding: bool = False
    quoted: bool = False
    rules: tuple[str, ...] = ("field_count", "date", "number", "not_null", "length")

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]


POSTING_FILE = FileSpec(
    prefix="ft_posting_f_", target="ft_posting", mode="append", sep=";",
    fields=(Field("oper_date", "date", "d-M-yyyy", not_null=True),
            Field("credit_account_rk", "long", not_null=True),
            Field("debet_account_rk", "long", not_null=True),
            Field("credit_amount", "money"),
            Field("debet_amount", "money")))

BALANCE_FILE = FileSpec(
    prefix="ft_balance_f_", target="ft_balance", mode="upsert", sep=";",
    keys=("on_date", "account_rk"),
    fields=(Field("on_date", "date", "dd.MM.yyyy", not_null=True),
            Field("account_rk", "long", not_null=True),
            Field("currency_rk", "long"),
            Field("balance_out", "money")))

ACCOUNT_FILE = FileSpec(
    prefix="md_account_d_", target="md_account", mode="upsert", sep=";",
    keys=("data_actual_date", "account_rk"),
    fields=(Field("data_actual_date", "date", "yyyy-MM-dd", not_null=True),
            Field("data_actual_end_date", "date", "yyyy-MM-dd", not_null=True),
            Field("account_rk", "long", not_null=True),
            Field("account_number", "text", not_null=True, max_chars=20),
            Field("char_type", "text", not_null=True, max_chars=1),
            Field("currency_rk", "long", not_null=True),
            Field("currency_code", "text", not_null=True, max_chars=3)))

DEAL_FILE = FileSpec(
    prefix="deal_info_", target="deal_info", mode="append", sep=",", quoted=True,
    detect_encoding=True, rules=("field_count", "date", "number"),
    fields=(Field("deal_rk", "long"), Field("deal_num", "text"), Field("deal_name", "text"),
            Field("deal_sum", "money"), Field("client_rk", "long"), Field("account_rk", "long"),
            Field("agreement_rk", "long"), Field("deal_start_date", "date", "yyyy-MM-dd"),
            Field("department_rk", "long"), Field("product_rk", "long"),
            Field("deal_type_cd", "text"), Field("effective_from_date", "date", "yyyy-MM-dd"),
            Field("effective_to_date", "date", "yyyy-MM-dd")))

FILE_SPECS = (POSTING_FILE, BALANCE_FILE, ACCOUNT_FILE, DEAL_FILE)
RULES = ("field_count", "date", "number", "not_null", "length")
#: Rule that a line breaks if it isn't in the encoding its kind of file must have.
ENCODING_RULE = "encoding"


def files_of(lines: DataFrame, spec: FileSpec) -> DataFrame:
    return lines.where(F.col("file_name").startswith(spec.prefix))


def _typed(f: Field, raw: Column) -> Column:
    empty = raw.isNull() | (raw == "")
    if f.kind == "date":
        v = F.try_to_date(raw, f.date_format)
    elif f.kind == "long":
        v = raw.try_cast("bigint")
    elif f.kind == "money":
        # more decimals than the column holds would be rounded away
        v = F.when(raw.try_cast("decimal(38,15)") == raw.try_cast(MONEY), raw.try_cast(MONEY))
    else:
        v = raw
    return F.when(~empty, v)


def checked_lines(lines: DataFrame, spec: FileSpec) -> DataFrame:
    """Data lines of the spec's files with typed fields and the rules each line breaks.

    Output: file_name, line_no, the typed fields, ``broken`` (array of rule names;
    a line with the wrong field count, or one that can't be decoded, breaks only that rule).
    """
    data = decoded_lines(files_of(lines, spec), spec.detect_encoding) \
        .where(F.col("line_no") > 1)
    fields = split_quoted(F.col("text")) if spec.quoted else split_plain(F.col("text"), spec.sep)
    data = data.select("file_name", "line_no", "encoding", fields.alias("_f"))
    n = len(spec.fields)
    typed, checks = [], {r: [] for r in RULES}
    for i, f in enumerate(spec.fields):
        raw = F.try_element_at(F.col("_f"), F.lit(i + 1))
        empty = raw == ""
        value = _typed(f, raw)
        typed.append(value.alias(f.name))
        if f.not_null:
            checks["not_null"].append(empty)
        if f.kind == "date":
            checks["date"].append(~empty & value.isNull())
        if f.kind in ("long", "money"):
            checks["number"].append(~empty & value.isNull())
        if f.max_chars is not None:
            checks["length"].append(F.length(raw) > f.max_chars)
    wrong_count = F.size("_f") != n

    def any_of(conds):
        out = F.lit(False)
        for c in conds:
            out = out | F.coalesce(c, F.lit(False))
        return out

    broken = F.when(F.col("_f").isNull(), F.array(F.lit(ENCODING_RULE))) \
        .when(wrong_count, F.array(F.lit("field_count"))).otherwise(
        F.filter(F.array(*[F.when(any_of(checks[r]), F.lit(r)) for r in RULES[1:]
                           if r in spec.rules]), lambda x: x.isNotNull()))
    return data.select("file_name", "line_no", "encoding", *typed, broken.alias("broken"))


def file_status(checked: DataFrame) -> DataFrame:
    """Per file: data lines, bad lines and acceptance (no bad line)."""
    return checked.groupBy("file_name").agg(
        F.count("*").alias("data_lines"),
        F.count_if(F.size("broken") > 0).alias("bad_lines"),
        F.first(F.when(F.size("broken") > 0, F.concat_ws(",", "broken")), True).alias("first_error"),
    ).withColumn("accepted", F.col("bad_lines") == 0)


def accepted_rows(lines: DataFrame, spec: FileSpec) -> tuple[DataFrame, DataFrame]:
    """(typed rows of accepted files with src_file and src_line, per-file status).

    Files with no data line are accepted with zero rows; the status covers every
    file of the spec, including header-only ones.
    """
    checked = checked_lines(lines, spec)
    names = files_of(lines, spec).select("file_name").distinct()
    status = names.join(file_status(checked), "file_name", "left").select(
        "file_name", F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
        F.coalesce("bad_lines", F.lit(0)).alias("bad_lines"), "first_error",
        F.coalesce("accepted", F.lit(True)).alias("accepted"))
    ok = checked.join(status.where("accepted").select("file_name"), "file_name", "left_semi")
    rows = ok.select(*spec.names, F.col("file_name").alias("src_file"),
                     F.col("line_no").alias("src_line"))
    return rows, status
