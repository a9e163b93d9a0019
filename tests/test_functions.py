"""Golden cases and properties of the column expressions, on rows built here."""

import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowhouse.functions import keys, text, values


def one_col(spark, items, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in items], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


PRICES = {
    "3 tỷ 500 triệu": 3_500_000_000,
    "3 tỷ 5": 3_000_000_005,
    "2,5 tỷ": 0,
    "2,5 tỷ 300 triệu": 300_000_000,
    "3tỷ": 0,
    "3 Tỷ": 0,
    "1 2 tỷ": 2_000_000_000,
    "2 nghìn tỷ": 2000,
    "-2 tỷ": -2_000_000_000,
    "+7 triệu": 7_000_000,
    "Thỏa thuận": 0,
    "": 0,
    "   ": 0,
    "850 triệu": 850_000_000,
    "  18 tỷ\t500 triệu \n": 18_500_000_000,
    "80 triệu/m²": 0,
    "5 tỷ,": 0,
    "9223372036854775807": 9223372036854775807,
    "9223372036854775808": None,
    "10 tỷ 9223372036854775807": None,
    "99999999999 tỷ": None,
    None: 0,
}


def test_parse_price_golden(spark):
    got = one_col(spark, list(PRICES), values.parse_price)
    assert dict(zip(PRICES, got)) == PRICES


DECIMAL_PRICES = {
    "2,5 tỷ": 2_500_000_000,
    "1,25 triệu": 1_250_000,
    "3 tỷ 500 triệu": 3_500_000_000,
    "2.5 tỷ": 0,
    "-2,5 tỷ": -2_500_000_000,
    "0,0000000019 tỷ": 1,
    "1,9999999999 triệu": 1_999_999,
    "2,5": 2,
    "9223372036,854775807 tỷ": 9223372036854775807,
    "9223372036,854775808 tỷ": None,
    None: 0,
}


def test_parse_price_decimal_golden(spark):
    got = one_col(spark, list(DECIMAL_PRICES), values.parse_price_decimal)
    assert dict(zip(DECIMAL_PRICES, got)) == DECIMAL_PRICES


def test_area_and_rooms(spark):
    areas = ["50 m²", "50 m2", "52,5 m²", "50m²", "4x15m", "Không rõ", None, ""]
    assert one_col(spark, areas, text.digits_only) == ["50", "502", "525", "50", "415", "", None, ""]
    assert one_col(spark, areas, values.area_from_digits) == [50.0, 502.0, 525.0, 50.0, 415.0, None, None, None]
    assert one_col(spark, areas, values.area_decimal) == [50.0, 50.0, 52.5, 50.0, 4.0, None, None, None]
    rooms = ["3 phòng", "Nhiều hơn 10", "99999999999", None, "x"]
    assert one_col(spark, rooms, values.rooms_from_digits) == [3, 10, None, None, None]


def test_posted_date(spark):
    items = ["05/10/2024", "5/10/2024", "2024-10-05", "Hôm nay", "31/02/2024", " 05/10/2024", "05/10/2024\n", None]
    got = one_col(spark, items, values.parse_posted_date)
    assert got == [datetime.date(2024, 10, 5)] + [None] * 7


def test_legal_status(spark):
    items = ["Sổ đỏ / Sổ hồng", "Sổ đỏ/ Sổ hồng", "Sổ hồng", "/x", "", None, " Sổ đỏ /x"]
    assert one_col(spark, items, text.legal_status_prefix) == ["Sổ đỏ ", "Sổ đỏ", "Sổ hồng", "", "", None, " Sổ đỏ "]
    trimmed = one_col(spark, items, lambda c: text.legal_status_prefix(c, trim=True))
    assert trimmed == ["Sổ đỏ", "Sổ đỏ", "Sổ hồng", "", "", None, "Sổ đỏ"]


def test_text_cleaning(spark):
    # Made-up listing text with emoji, punctuation, a no-break space (after "Nhà")
    # and a decomposed accent (in "Hé").
    items = ["🔥 hẻm 12/3!", "Nhà đẹp 🤩 (100%)", "Hé ✅", None]
    assert one_col(spark, items, text.keep_allowed_chars) == [" hẻm 123", "Nhàđẹp  100", "He ", None]
    assert one_col(spark, items, text.strip_emoji) == [" hẻm 12/3!", "Nhà đẹp 🤩 (100%)", "Hé ", None]
    assert one_col(spark, items, text.contains_emoji) == [True, False, True, False]


def test_wider_letters_keep_decomposed_accents(spark):
    # "Hé" written with a combining acute accent (made up for the test).
    marks = "\u0300\u0301\u0303\u0309\u0323"
    got = one_col(spark, ["He\u0301!"], lambda c: text.keep_allowed_chars(c, extra_letters=marks))
    assert got == ["He\u0301"]


def test_vietnamese_letters():
    import unicodedata

    # Each vowel under the six tones (level, grave, acute, hook above, tilde, dot below),
    # plus đ, in both cases, composed; the plain ASCII vowels are not part of the set.
    tones = ["", "\u0300", "\u0301", "\u0309", "\u0303", "\u0323"]
    lower = [unicodedata.normalize("NFC", v + t) for v in "a ă â e ê i o ô ơ u ư y".split() for t in tones] + ["đ"]
    rule = {c for c in lower + [c.upper() for c in lower] if not c.isascii()}
    letters = text.vietnamese_letters()
    assert len(letters) == 134 == len(set(letters))
    assert set(letters) == rule
    assert all(len(unicodedata.normalize("NFC", c)) == 1 for c in letters)


def test_whitespace_helpers(spark):
    items = ["a \t  b", "   ", "", None, "　x "]
    assert one_col(spark, items, text.collapse_whitespace) == ["a b", " ", None, None, " x "]
    assert one_col(spark, items, text.strip_ws) == ["a \t  b", "", "", None, "x"]
    assert one_col(spark, ["\n\tA\n B\t\n"], text.strip_layout) == ["A B"]
    assert one_col(spark, ["\n\tA\tB \n"], lambda c: text.strip_layout(c, tabs=False)) == ["A\tB"]


def test_street_name(spark):
    items = ["Đường X, Phường 1", "12 Đường Số 5", "Hẻm 4/2 X", "Đường"]
    got = one_col(spark, items, lambda c: text.street_name(text.collapse_whitespace(c)))
    assert got == ["X", "12  Số 5", "Hẻm 4/2 X", ""]


def test_content_key_distinguishes_null_and_empty(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", ""), ("a", None)], "x string, y string")
    got = [r[0] for r in df.select(keys.content_key(F.col("x"), F.col("y"))).collect()]
    assert len(set(got[:3])) == 3 and got[0] == got[3]


idempotent_text = st.text(
    alphabet=st.sampled_from(list("aZ9 .,\t\n /!%ăđẻ🔥🤩✅́　")), max_size=30
)


@settings(max_examples=25, deadline=None)
@given(st.lists(idempotent_text, min_size=1, max_size=8))
def test_cleaning_is_idempotent(spark, items):
    for fn in (text.strip_emoji, text.keep_allowed_chars, text.collapse_whitespace, text.strip_layout):
        once = one_col(spark, items, fn)
        assert one_col(spark, once, fn) == once


@pytest.mark.parametrize("amount", [0, 1, 999, 1_000_000, 3_500_000_000, 18_500_500_000])
def test_formatted_price_parses_back(spark, amount):
    ty, rest = divmod(amount, 1_000_000_000)
    tr, rest = divmod(rest, 1_000_000)
    ng, dong = divmod(rest, 1_000)
    parts = [f"{ty} tỷ" if ty else "", f"{tr} triệu" if tr else "", f"{ng} nghìn" if ng else "", str(dong) if dong else ""]
    worded = " ".join(p for p in parts if p) or "0"
    assert one_col(spark, [worded], values.parse_price) == [amount]
