"""Format-preserving pseudonyms for personal numbers, dates and addresses, in SQL expressions only.

A value is found by its form, validated, and replaced by another valid value of the same form. The
replacement is a keyed permutation (a Feistel network whose rounds are keyed SHA-256 digests), so
equal values get equal pseudonyms in every document, different values different ones, and nobody
without the key can turn them back or guess them by trying.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
#: Characters of bank account numbers (IBAN) after country and check number.
ACCOUNT_LENGTHS = {
    11: "NO", 12: "BE", 14: "DK|FI|FO|GL|NL", 15: "MK|SI", 16: "AT|BA|EE|KZ|LT|LU|XK", 17: "CH|CR|HR|LI|LV",
    18: "BG|BH|DE|GB|GE|IE|ME|RS|VA", 19: "AE|GI|IL|IQ|TL", 20: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 21: "LY|PT|ST", 22: "IS|TR",
    23: "FR|GR|IT|MC|MR|SM", 24: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV", 25: "BR|EG|PS|QA|UA", 26: "JO|KW|MU", 27: "MT|SC", 28: "LC",
}
#: Calling codes of one and two digits; all others have three.
CALLING_CODE = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: Forms of values, each bounded so that it never starts or ends inside a longer number or word.
FORMS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "account": r"(?<![\p{L}\p{N}])(?:" + "|".join(rf"(?:{c})\d\d(?: ?[A-Z\d]){{{n}}}" for n, c in ACCOUNT_LENGTHS.items()) + r")(?![\p{L}\p{N}])",
    "date": (r"(?<![\p{L}\p{N}./-])(?:\d{4}(?:-\d{2}-|/\d{2}/)\d{2}|\d{1,2}(?:\.\d{1,2}\.|/\d{1,2}/|-\d{1,2}-)\d{4})"
             r"(?:(?=[Tt]\d{2}(?!\d{3}))|(?![\p{L}\p{N}-]|[./]\d))"),
    "address": r"(?<![\p{L}\p{N}.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?[\p{L}\p{N}])",
    "phone": (r"(?<![\p{L}\p{N}])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[.-]\d{3}[ .-])\d{4}|\+\d{1,3}[ .-]?\d{3} \d{3}[ .-]\d{4}"
              r"|(?<!\d )\d{3} \d{3}[ .-]\d{4}(?! \d))(?![\p{L}\p{N}])"),
    "pairs": r"(?<![\p{L}\p{N}])(?<!\d[ .-])0[1-9](?:[ .-]\d{2}){4}(?![\p{L}\p{N}])(?![ .-]\d\d(?!\d))",
}
#: A plus, then 8 to 15 digits, up to where a value of another form or a long number starts.
FORMS["international"] = (r"(?<![\p{L}\p{N}])\+[1-9](?:(?:[ ./-](?!" + "|".join(FORMS[f] for f in ("date", "address", "phone", "pairs"))
                          + r"|\d{4}[ -]?\d{4}[ -]?\d{4}))?\(?\d\)?){7,14}(?![\p{L}\p{N}])")
#: The first four digits of payment cards by the issuers' number ranges.
ISSUERS = r"(?:[456]\d{3}|2[2-7]\d\d|3(?:0[0-5]|5[2-8]|[46-9]\d)\d)"
#: Card numbers in one piece, in fours (perhaps with a short group after them), or as four, six and the rest. Rows
#: of numbers with four digits that go on before or after are left alone.
FORMS["card"] = (r"(?<![\p{L}\p{N}])" + ISSUERS + r"(?:\d{9,15}|[ -]\d{6}[ -]\d{4,5}|(?<!\d{4}[ -]\d{4})(?:[ -]\d{4}){3}(?![ -]\d{4}(?!\d))(?:[ -]\d{1,3})?)"
                 r"(?![\p{L}\p{N}])")
ANY_FORM = "|".join(FORMS.values())
#: 1900-01-01 to 2099-12-31 has 73,049 = 17 * 4,297 days.
FIRST_DAY, DAY_PARTS = "1900-01-01", (17, 4297)


def once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), then)[0]


def _digest_number(*parts: Column) -> Column:
    """A number below 2^60 from a SHA-256 digest of the parts."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", *parts), 256), 1, 15), 16, 10).cast("long")


def permuted_pair(a: Column, b: Column, size_a: Column, size_b: Column, key: str, form: str | Column) -> Column:
    """A permutation of the pairs (a, b) with a < size_a and b < size_b: rounds add to one half, in turn, a
    keyed digest of the other."""
    form = F.lit(form) if isinstance(form, str) else form

    def step(s: Column, i: Column) -> Column:
        mix = lambda other: _digest_number(F.lit(key), form, i, other)
        return F.when(i % 2 == 0, F.struct(((s["a"] + mix(s["b"])) % size_a).alias("a"), s["b"].alias("b"))).otherwise(
            F.struct(s["a"].alias("a"), ((s["b"] + mix(s["a"])) % size_b).alias("b")))

    start = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def permuted_digits(digits: Column, key: str, form: str) -> Column:
    """Another string of as many digits (at most 36)."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    power = lambda n: F.pow(F.lit(10.0), n).cast("long")
    p = permuted_pair(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest), power(half), power(rest), key,
                      F.concat(F.lit(form), F.length(digits).cast("string")))
    return F.transform(F.array(p), lambda x: F.concat(F.lpad(x["a"].cast("string"), half, F.lit("0")), F.lpad(x["b"].cast("string"), rest, F.lit("0"))))[0]


def luhn_sum(digits: Column) -> Column:
    """The check sum of payment card numbers: every second digit from the right doubled, minus 9 if above 9."""
    d = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 1, c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)).otherwise(c.cast("int")))
    return F.aggregate(d, F.lit(0), lambda s, x: s + F.coalesce(x, F.lit(0)))


def with_digits(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, in order, by those of ``digits``; everything else stays."""
    place = lambda i: F.length(digits_of(F.substring(value, F.lit(1), i + 1)))
    return F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(c.rlike(r"^\d$"), F.substring(digits, place(i), F.lit(1))).otherwise(c)), "")


def permuted_name(name: Column, key: str, form: str) -> Column:
    """Another string with letters a-z, A-Z and digits in the same places; other signs stay.

    Other letters become characters of the same 32 in the code table, so names in any script are hidden. The halves of the string take turns: a keyed digest of one shifts each character of the other.
    """
    half = F.floor(F.length(name) / 2).cast("int")

    def shifted(text: Column, by: Column) -> Column:
        def move(c: Column, i: Column) -> Column:
            n = F.conv(F.substring(by, 4 * (i % 15) + 1, F.lit(4)), 16, 10).cast("int") + i
            turn = lambda first, size: F.char((F.ascii(c) - first + n) % size + first)
            point = F.ascii(c) - F.ascii(c) % 32 + (F.ascii(c) + n) % 32
            other = F.decode(F.unhex(F.lpad(F.hex(point), 8, "0")), "UTF-32")
            return F.when(c.rlike("^[a-z]$"), turn(97, 26)).when(c.rlike("^[A-Z]$"), turn(65, 26)).when(c.rlike("^[0-9]$"), turn(48, 10)).when(
                c.rlike(r"^[\p{L}\p{M}\p{N}]$"), other).otherwise(c)

        return F.array_join(F.transform(F.split(text, ""), move), "")

    def step(s: Column, i: Column) -> Column:
        mix = lambda other: F.sha2(F.concat_ws("|", F.lit(key), F.lit(form), i, other), 256)
        return F.when(i % 2 == 0, F.struct(shifted(s["a"], mix(s["b"])).alias("a"), s["b"].alias("b"))).otherwise(
            F.struct(s["a"].alias("a"), shifted(s["b"], mix(s["a"])).alias("b")))

    start = F.struct(F.substring(name, F.lit(1), half).alias("a"), F.substring(name, half + 1, F.length(name)).alias("b"))
    p = F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)
    return F.concat(p["a"], p["b"])


def card_pseudonym(value: Column, key: str) -> Column:
    """Another card number in the same writing; the last digit is the check digit and is worked out anew."""
    payload = once(digits_of(value), lambda d: permuted_digits(F.substring(d, F.lit(1), F.length(d) - 1), key, "card"))
    card = once(payload, lambda p: F.concat(p, ((10 - luhn_sum(F.concat(p, F.lit("0"))) % 10) % 10).cast("string")))
    return once(card, lambda c: with_digits(value, c))


def with_card_replaced(value: Column, key: str) -> Column:
    """A value in card form with its pseudonym; the value itself if its check digit is wrong.

    A short group after four fours may belong to the number or be something else, such as the security code.
    """
    right = lambda card: luhn_sum(digits_of(card)) % 10 == 0
    head = F.regexp_extract(value, r"^(?:\d{4}[ -]){3}\d{4}(?=[ -])", 0)
    return once(head, lambda h: F.when((h != "") & right(h), F.concat(card_pseudonym(h, key), F.substring(value, F.length(h) + 1, F.length(value))))
                .when(right(value), card_pseudonym(value, key)).otherwise(value))


def rest_by_97(account: Column) -> Column:
    """The rest of an account number divided by 97, with letters read as 10 to 35."""
    number = lambda c: F.when(c.rlike("^[0-9]$"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    return F.aggregate(F.transform(F.split(account, ""), number), F.lit(0), lambda s, x: (s * F.when(x > 9, 100).otherwise(10) + x) % 97)


def account_pseudonym(value: Column, key: str) -> Column:
    """Another account number of the same country and writing with a right check number; the value itself if its own is wrong."""
    def replaced(plain: Column) -> Column:
        country = F.substring(plain, 1, 2)
        new = once(permuted_name(F.substring(plain, 5, 40), key, "account"), lambda n: F.concat(
            country, F.lpad((98 - rest_by_97(F.concat(n, country, F.lit("00")))).cast("string"), 2, "0"), n))
        place = lambda i: F.length(F.replace(F.substring(value, F.lit(1), i + 1), F.lit(" "), F.lit("")))
        spaced = once(new, lambda n: F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(c == " ", c).otherwise(F.substring(n, place(i), F.lit(1)))), ""))
        return F.when(rest_by_97(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))) == 1, spaced).otherwise(value)

    return once(F.replace(value, F.lit(" "), F.lit("")), replaced)


def date_pseudonym(value: Column, key: str) -> Column:
    """Another day from 1900 to 2099 in the same writing; days are permuted by their number.

    Dates that end with the year have the day first, or the month if only that gives a date.
    """
    first = F.lit(FIRST_DAY).cast("date")
    orders = {"ymd": r"^(\d{4})\D(\d+)\D(\d+)$", "dmy": r"^(\d+)\D(\d+)\D(\d{4})$", "mdy": r"^(\d+)\D(\d+)\D(\d{4})$"}

    def day(order: str) -> Column:
        part = lambda c: F.regexp_extract(value, orders[order], order.index(c) + 1)
        date = F.concat_ws("-", part("y"), F.lpad(part("m"), 2, "0"), F.lpad(part("d"), 2, "0"))
        n = F.datediff(F.try_to_date(date, "yyyy-MM-dd"), first)
        return F.when(n.between(0, DAY_PARTS[0] * DAY_PARTS[1] - 1), F.struct(n.alias("n"), F.lit(order).alias("order")))

    def written(d: Column) -> Column:
        parts = permuted_pair(F.floor(d["n"] / DAY_PARTS[1]), d["n"] % DAY_PARTS[1], F.lit(DAY_PARTS[0]), F.lit(DAY_PARTS[1]), key, "date")
        new = once(parts, lambda p: F.date_add(first, (p["a"] * DAY_PARTS[1] + p["b"]).cast("int")))
        sign = F.regexp_extract(value, r"\D", 0)
        # Days and months of one digit are written so in the whole date.
        short = value.rlike(r"(?:^|\D)\d(?:\D|$)")
        number = lambda n: F.when(short, n.cast("string")).otherwise(F.lpad(n.cast("string"), 2, "0"))
        row = lambda *parts: F.concat(parts[0], sign, parts[1], sign, parts[2])
        return once(new, lambda x: once(F.struct(F.year(x).cast("string").alias("y"), number(F.month(x)).alias("m"), number(F.day(x)).alias("d")), lambda p: (
            F.when(d["order"] == "ymd", row(p["y"], p["m"], p["d"])).when(d["order"] == "dmy", row(p["d"], p["m"], p["y"])).otherwise(row(p["m"], p["d"], p["y"])))))

    return F.coalesce(once(F.coalesce(*map(day, orders)), written), value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a value found by one of the forms; the value itself if it is not valid."""
    digits = digits_of(value)
    # Internet addresses: four bytes as two halves of 16 bits.
    byte = lambda i: F.split(value, r"\.")[i].cast("int")
    halves = permuted_pair(byte(0) * 256 + byte(1), byte(2) * 256 + byte(3), F.lit(65536), F.lit(65536), key, "address")
    address = F.transform(F.array(halves), lambda h: F.concat_ws(".", *(x.cast("string") for x in (
        F.floor(h["a"] / 256), h["a"] % 256, F.floor(h["b"] / 256), h["b"] % 256))))[0]
    # Phone numbers keep their country code.
    local = F.right(digits, F.lit(10))
    phone = F.concat(F.substring(digits, F.lit(1), F.length(digits) - 10), permuted_digits(local, key, "phone"))
    code = F.regexp_extract(digits, CALLING_CODE, 0)
    abroad = F.concat(code, once(F.substring(digits, F.length(code) + 1, F.length(digits)), lambda d: permuted_digits(d, key, "phone")))
    email = F.concat(permuted_name(F.substring_index(value, "@", 1), key, "email"), F.lit("@"), F.substring_index(value, "@", -1))
    whole = lambda form: value.rlike(f"^(?:{FORMS[form]})$")
    return (F.when(F.instr(value, "@") > 0, email)
            .when(whole("account"), account_pseudonym(value, key))
            .when(whole("date"), date_pseudonym(value, key))
            .when(whole("address"), F.when(F.greatest(*(byte(i) for i in range(4))) < 256, address).otherwise(value))
            .when(whole("phone"), once(phone, lambda p: with_digits(value, p)))
            .when(whole("pairs"), once(F.concat(F.lit("0"), permuted_digits(F.substring(digits, 2, 9), key, "phone")), lambda p: with_digits(value, p)))
            .when(F.startswith(value, F.lit("+")), once(abroad, lambda p: with_digits(value, p)))
            .otherwise(with_card_replaced(value, key)))


def pseudonymised(text: Column, key: str) -> Column:
    """``text`` with every personal value replaced by its pseudonym."""
    found = F.regexp_extract_all(text, F.lit(ANY_FORM), F.lit(0))
    new = F.transform(found, lambda v: pseudonym(v, key))
    between = F.split(text, ANY_FORM, -1)
    pieces = F.zip_with(between, new, lambda b, n: F.concat(b, F.coalesce(n, F.lit(""))))
    return F.when(text.rlike(ANY_FORM), F.array_join(pieces, "")).otherwise(text)


def replace_personal_values(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in ``text_col``; all columns and rows stay, and null texts stay null.

    Replaced are e-mail addresses (the part before @); dates from 1900 to 2099 written as yyyy-mm-dd,
    yyyy/mm/dd or with the year last after points, slashes or hyphens, also with a time after them;
    IPv4 addresses; phone numbers of ten digits in North American writing or in pairs (06 12 34 56 78),
    and all that start with a plus and the country's code; bank account numbers (IBAN) with a right
    check number; and payment card numbers of known issuers with a right check digit, also with other
    numbers beside them. Values that fail their check stay as they are, as do rows of other numbers.
    """
    return docs.withColumn(text_col, pseudonymised(F.col(text_col), key))
