"""Format-preserving pseudonyms for personal data, with Spark's own functions only.

Validated numbers and dates are permuted within their format by a keyed Feistel
network: a card number becomes another valid card number, a date another date.
The permutation depends on the key and the kind of value alone, so equal values
stay linked across documents, and whoever holds the key can undo it.  Mail
addresses and secrets are no numbers; keyed digests take their place.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.scratch import shared_folder

ROUNDS = 8
#: Dates are permuted within the cycle of 400 Gregorian years from this day on.
FIRST_DAY = "1800-01-01"
CYCLE_DAYS = 146_097
#: 240 * 240 of these days are the 12th of their month or earlier ones, 9 * 9833 are later ones.
EARLY_GROUPS, EARLY_PER_GROUP = 240, 240
LATE_GROUPS, LATE_PER_GROUP = 9, 9833
#: Hexadecimal digits of a digest that stands for a value: too many for two values ever to share one.
DIGEST_DIGITS = 24
#: Country codes of one, two and three digits.
COUNTRY_CODE = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

_EDGE = r"(?<![\p{L}\p{N}])"
_BYTE = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
EMAIL = r"(?<![\w.+-])[\w.+-]{1,64}@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63}){1,8}"
NAMED_SECRET = r"(?<![\p{L}\p{N}])(?i:password|passwd|pwd|token|secret|api[_-]?key|access[_-]?key)[\"']?(?:\h*+|\s{0,3})[=:](?:\h*+|\s{0,3})[\"']?[^\s\"',;]{6,}+"
KEY_FORMATS = _EDGE + r"(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{30,}+|sk-[A-Za-z0-9_-]{20,}+|xox[abprs]-[A-Za-z0-9-]{10,}+|eyJ[\w-]{10,}+\.[\w-]{10,}+\.[\w-]{5,}+)"
ADDRESS = rf"(?<![\d.]){_BYTE}(?:\.{_BYTE}){{3}}(?!\.?\d)"
DATE = r"(?<![\d./-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?![\d/-]|\.\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])"
PHONE = (r"(?<![\d+])(?:\+\d{1,3}[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}|\+\d{2,3}(?: \d{2,4}){2,5}(?!\.\d)"
         r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\d)")
ACCOUNT = _EDGE + r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![\p{L}\p{N}])"
CARD = r"(?<!\d)(?=[2-6])(?:4\d{12}|\d{14,19}|\d{4}(?: \d{4}){2} \d{1,7}|\d{4}(?:-\d{4}){2}-\d{1,7}|\d{4} \d{6} \d{4,5}|\d{4}-\d{6}-\d{4,5})(?!\d)"
ANY = "|".join((EMAIL, NAMED_SECRET, KEY_FORMATS, ADDRESS, DATE, SOCIAL, PHONE, ACCOUNT, CARD))
#: What every one of them holds.
HINT = r"[0-9@=:]|AKIA"


def _digest(key: str, kind: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit(kind), *(p.cast("string") for p in parts)), 256)


def feistel(left: Column, right: Column, sizes: tuple[Column, Column], key: str, kind: str, undo: bool = False) -> tuple[Column, Column]:
    """A keyed permutation of all pairs with 0 <= left < sizes[0] and 0 <= right < sizes[1] (longs), or its inverse."""

    def value(i: Column, x: Column) -> Column:
        return F.conv(F.substring(_digest(key, kind, i, x, *sizes), 1, 14), 16, 10).cast("long")

    def step(state: Column, i: Column) -> Column:
        a, b = state["a"], state["b"]
        sign = F.lit(-1 if undo else 1)
        return F.when(i % 2 == 0, F.struct(F.pmod(a + sign * value(i, b), sizes[0]).alias("a"), b.alias("b"))).otherwise(
            F.struct(a.alias("a"), F.pmod(b + sign * value(i, a), sizes[1]).alias("b")))

    order = range(ROUNDS - 1, -1, -1) if undo else range(ROUNDS)
    end = F.aggregate(F.array(*(F.lit(i) for i in order)), F.struct(left.cast("long").alias("a"), right.cast("long").alias("b")), step)
    return end["a"], end["b"]


def permute_digits(digits: Column, key: str, kind: str, undo: bool = False) -> Column:
    """Another string of as many digits (2 to 30), or the one that it stands for."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    a, b = feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, n - half),
                   (F.pow(F.lit(10), half).cast("long"), F.pow(F.lit(10), n - half).cast("long")), key, kind, undo)
    return F.concat(F.lpad(a.cast("string"), half, "0"), F.lpad(b.cast("string"), n - half, "0"))


def _refill(shape: Column, digits: Column) -> Column:
    """shape with its digits replaced by the given ones, in order."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))

    def put(state: Column, c: Column) -> Column:
        digit = c.between("0", "9")
        return F.struct(F.concat(state["out"], F.when(digit, F.substring(digits, state["at"], F.lit(1))).otherwise(c)).alias("out"),
                        (state["at"] + digit.cast("int")).alias("at"))

    return F.aggregate(F.split(shape, ""), start, put)["out"]


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, r"\D", "")


def _valid(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def card_pseudonym(x: Column, key: str, undo: bool = False) -> Column:
    """Another number with the same first digit and a valid check digit; numbers without one are no cards and stay."""
    digits = _digits(x)

    def completed(payload: Column) -> Column:
        return F.concat(payload, F.filter(F.array(*(F.lit(str(i)) for i in range(10))), lambda c: _valid(F.concat(payload, c)))[0])

    payload = F.concat(F.substring(digits, 1, 1), permute_digits(F.substring(digits, F.lit(2), F.length(digits) - 2), key, "card", undo))
    return F.when(_valid(digits), _refill(x, F.transform(F.array(payload), completed)[0])).otherwise(x)


def _remainder(x: Column) -> Column:
    """What 97 leaves of a number whose letters stand for 10 to 35."""
    return F.aggregate(F.split(x, ""), F.lit(0), lambda rest, c: F.when(c.between("0", "9"), (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97))


def account_pseudonym(x: Column, key: str, undo: bool = False) -> Column:
    """Another international bank account number of the same country and letters; what has wrong check digits stays."""
    whole = F.replace(x, F.lit(" "), F.lit(""))
    country, own = F.substring(whole, 1, 2), F.substring(whole, F.lit(5), F.length(whole))
    digits = permute_digits(_digits(own), key, "account", undo)

    def checked(digits: Column) -> Column:
        return F.concat(F.lpad((98 - _remainder(F.concat(_refill(own, digits), country, F.lit("00")))).cast("string"), 2, "0"), digits)

    valid = (_remainder(F.concat(own, F.substring(whole, 1, 4))) == 1) & (F.length(_digits(own)) >= 2)
    return F.when(valid, _refill(x, F.transform(F.array(digits), checked)[0])).otherwise(x)


def phone_pseudonym(x: Column, key: str, undo: bool = False) -> Column:
    """Another number of the same country code and grouping.  The digits after the code alone decide on it, so all notations stay linked."""
    country = F.regexp_extract(x, COUNTRY_CODE, 0)
    rest = F.substring(x, F.length(country) + 1, F.length(x))
    return F.concat(country, _refill(rest, permute_digits(_digits(rest), key, "phone", undo)))


def address_pseudonym(x: Column, key: str, undo: bool = False) -> Column:
    """Another IPv4 address."""
    part = [p.cast("long") for p in (F.split(x, r"\.")[i] for i in range(4))]
    a, b = feistel(part[0] * 256 + part[1], part[2] * 256 + part[3], (F.lit(65536), F.lit(65536)), key, "address", undo)
    return F.concat_ws(".", *(p.cast("string") for p in (F.floor(a / 256), a % 256, F.floor(b / 256), b % 256)))


def _late_day(rank: Column) -> Column:
    """The day of this rank, from 0, among those from FIRST_DAY on that come after the 12th of their month."""
    first = F.lit(FIRST_DAY).cast("date")
    guess = F.floor(rank * 4800 / (LATE_GROUPS * LATE_PER_GROUP)).cast("int")  # the month, or one beside it

    def within(month: Column) -> Column:
        start = F.add_months(first, month)
        return F.struct((rank - F.datediff(start, first) + 12 * month).cast("int").alias("after"), start.alias("start"))

    month = F.filter(F.transform(F.array(guess + 1, guess, guess - 1), within), lambda m: m["after"] >= 0)[0]
    return F.date_add(month["start"], month["after"] + 12)


def permute_day(date: Column, key: str, undo: bool = False) -> Column:
    """Another day of the 400 years from FIRST_DAY on.  Days up to the 12th of a month and later ones stay among themselves."""
    first = F.lit(FIRST_DAY).cast("date")
    month = (F.year(date) - F.year(first)) * 12 + F.month(date) - 1

    def moved(rank: Column, groups: int, size: int, kind: str) -> Column:
        a, b = feistel(F.floor(rank / size), rank % size, (F.lit(groups), F.lit(size)), key, kind, undo)
        return a * size + b

    early = moved(month * 12 + F.dayofmonth(date) - 1, EARLY_GROUPS, EARLY_PER_GROUP, "early day")
    late = moved(F.datediff(date, first) - 12 * (month + 1), LATE_GROUPS, LATE_PER_GROUP, "late day")
    return F.when(F.dayofmonth(date) <= 12, F.transform(F.array(early), lambda r: F.date_add(F.add_months(first, F.floor(r / 12).cast("int")), (r % 12).cast("int")))[0]).otherwise(
        F.transform(F.array(late), _late_day)[0])


def date_pseudonym(x: Column, key: str, undo: bool = False) -> Column:
    """Another day in the same notation, the same one for all notations; what is no day of the 400 years stays.

    Dates with slashes are read as day/month/year, or else as month/day/year.
    The latter have a day after the 12th, and so have their pseudonyms: none can be mistaken for the former.
    """
    def of(notation: str) -> Column:
        return F.struct(F.try_to_timestamp(x, F.lit(notation)).cast("date").alias("day"), F.lit(notation).alias("notation"))

    def written(read: Column) -> Column:
        changed = F.transform(F.array(permute_day(read["day"], key, undo)), lambda d: F.when(read["notation"] == "yyyy-MM-dd", F.date_format(d, "yyyy-MM-dd")).when(
            read["notation"] == "dd.MM.yyyy", F.date_format(d, "dd.MM.yyyy")).when(read["notation"] == "dd/MM/yyyy", F.date_format(d, "dd/MM/yyyy")).otherwise(F.date_format(d, "MM/dd/yyyy")))[0]
        return F.when(F.datediff(read["day"], F.lit(FIRST_DAY).cast("date")).between(0, CYCLE_DAYS - 1), changed).otherwise(x)

    slashes = F.when(F.try_to_timestamp(x, F.lit("dd/MM/yyyy")).isNotNull(), of("dd/MM/yyyy")).otherwise(of("MM/dd/yyyy"))
    read = F.when(x.contains("-"), of("yyyy-MM-dd")).when(x.contains("."), of("dd.MM.yyyy")).otherwise(slashes)
    return F.transform(F.array(read), written)[0]


def email_pseudonym(x: Column, key: str) -> Column:
    """A made-up mailbox; equal addresses share it and equal hosts share a host."""
    parts = F.split(F.lower(x), "@")
    return F.concat(F.lit("user-"), F.substring(_digest(key, "mail", F.lower(x)), 1, DIGEST_DIGITS), F.lit("@host-"), F.substring(_digest(key, "host", parts[1]), 1, DIGEST_DIGITS), F.lit(".invalid"))


def _pseudonym(x: Column, key: str) -> Column:
    def is_a(pattern: str) -> Column:
        return x.rlike(f"^(?:{pattern})$")

    name = F.regexp_extract(x, r"^(?:[^=:]*[=:]\s*[\"']?)?", 0)
    secret = F.concat(name, F.lit("[secret-"), F.substring(_digest(key, "secret", F.substring(x, F.length(name) + 1, F.length(x))), 1, DIGEST_DIGITS), F.lit("]"))
    return (F.when(is_a(NAMED_SECRET) | is_a(KEY_FORMATS), secret).when(x.contains("@"), email_pseudonym(x, key))
            .when(is_a(ADDRESS), address_pseudonym(x, key)).when(is_a(DATE), date_pseudonym(x, key))
            .when(is_a(SOCIAL), _refill(x, permute_digits(_digits(x), key, "social")))
            .when(is_a(PHONE), phone_pseudonym(x, key)).when(is_a(ACCOUNT), account_pseudonym(x, key)).otherwise(card_pseudonym(x, key)))


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """docs with the personal data in a text column replaced; all other text, rows and columns stay as they are.

    Found are mail addresses, IPv4 addresses, dates, card and international bank
    account numbers with valid check digits, social security and phone numbers, passwords, tokens and keys.
    Null and empty texts stay.
    """
    text = F.col(f"`{text_col}`")
    found = F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(f"({ANY})"), F.lit(1)))
    between = F.split(text, ANY, -1)
    replaced = F.concat(F.transform(found, lambda x: _pseudonym(x, key)), F.array(F.lit("")))
    return docs.withColumn(text_col, F.when(F.size(found) > 0, F.array_join(F.zip_with(between, replaced, lambda a, b: F.concat(a, b)), "")).otherwise(text))


def session_key(spark: SparkSession) -> str:
    """The key in spark.ledgerline.pseudonymKey, or else one that only this cluster's shared folder holds.

    The latter is drawn at random when it is first needed, and kept, so that
    values stay linked from run to run.
    """
    key = spark.conf.get("spark.ledgerline.pseudonymKey", None)
    if key:
        return key
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(shared_folder(spark))
    path, system = jvm.org.apache.hadoop.fs.Path(folder, "pseudonym-key"), folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not system.exists(path):
        draft = jvm.org.apache.hadoop.fs.Path(folder, f".pseudonym-key-{secrets.token_hex(8)}")
        out = system.create(draft, False)
        out.write(bytearray(secrets.token_hex(32).encode()))
        out.close()
        if not system.rename(draft, path):  # another run was first
            system.delete(draft, False)
    stream = system.open(path)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def pseudonymous_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with pseudonyms in place of personal data."""
    return pseudonymize(spark.read.parquet(f"{sf_dir}/documents.parquet"), session_key(spark))
