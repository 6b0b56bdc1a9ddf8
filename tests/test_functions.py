import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from eventshare.functions import dates, numbers, urls, vectors
from eventshare.runtime import create_local_dataframe

TEXT_CASES = {
    dates.event_day: {
        "20200229121500": date(2020, 2, 29),
        "20200530": date(2020, 5, 30),
        "20200530junk": date(2020, 5, 30),
        "15821010": date(1582, 10, 10),
        **dict.fromkeys(
            ["20190229", "202005", "2020051 ", "2020-05-30", "00000101", "", None]
        ),
    },
    dates.parse_day: {
        "20200530": date(2020, 5, 30),
        "2020-05-30": date(2020, 5, 30),
        **dict.fromkeys(
            ["2020-0530", "2020-5-30", "20200530 ", "20200530\n", "202005301", "0"]
        ),
    },
    dates.event_time: {
        "20190908003000": datetime(2019, 9, 8, 0, 30),
        **dict.fromkeys(
            ["20200530240000", "20200530120060", "20190231120000", "20200530120000.0"]
        ),
    },
    dates.day_of_file_name: {
        "events_20200530.csv": date(2020, 5, 30),
        **dict.fromkeys(
            ["events_20200230.csv", "._events_20200530.csv", "events_20200530xcsv"]
        ),
    },
    numbers.parse_number: {
        "0.9": 0.9,
        ".912": 0.912,
        "-9.12e-1": -0.912,
        "+1E3": 1000.0,
        **dict.fromkeys(
            ["0,912", "0.9[a]", "n/a", "", "NaN", "Infinity", "1d", "0x1p3", "."]
        ),
    },
    numbers.parse_count: {"007": 7, **dict.fromkeys(["-1", "4.0", " 1", "9" * 19, ""])},
    numbers.parse_plain_decimal: {
        "-1.5": -1.5,
        **dict.fromkeys(["-1,5", "1e3", ".5", "+1"]),
    },
    urls.host: {
        "https://WWW.News.example:8443/a": "www.news.example",
        "http://a.example#top": "a.example",
        **dict.fromkeys(
            ["https:///path", "HTTP://a.example", "see http://a.example", None]
        ),
    },
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_strings_are_parsed_strictly(spark, function):
    df = create_local_dataframe(
        spark, [(text,) for text in TEXT_CASES[function]], "text string"
    )
    assert (
        dict(df.select("text", function(F.col("text"))).collect())
        == TEXT_CASES[function]
    )


def test_date_formatting_and_subtraction(spark):
    day = F.lit(date(2020, 5, 30))
    result_df = spark.range(1).select(
        dates.format_day(day),
        dates.daily_file_name(day, "news_"),
        dates.subtract_days(day, F.col("id") + 365),
    )
    assert tuple(result_df.first()) == (
        "20200530",
        "news_20200530.csv",
        date(2019, 5, 31),
    )


def test_safe_ratio_is_zero_for_non_positive_denominator(spark):
    df = create_local_dataframe(spark, [(1, 4), (3, 0), (3, -1)], "x int, y int")
    ratios = df.select(numbers.safe_ratio(F.col("x"), F.col("y"))).collect()
    assert [ratio for (ratio,) in ratios] == [0.25, 0.0, 0.0]


def test_log_gamma_matches_the_standard_library(spark):
    df = create_local_dataframe(
        spark, [(x,) for x in (1e-9, 0.3, 1.0, 7.5, 1e4, 1e11)], "x double"
    )
    for x, result in df.select("x", numbers.log_gamma(F.col("x"))).collect():
        assert result == pytest.approx(math.lgamma(x), rel=1e-12, abs=1e-9)


def test_merge_maps_sums_numbers_and_concatenates_arrays(spark):
    merged_df = spark.range(1).select(
        vectors.merge_maps(
            F.expr("map('a', 1, 'b', 2)"), F.expr("map('b', 3, 'c', 4)")
        ),
        vectors.merge_maps(
            F.expr("map('a', array(1))"),
            F.expr("map('a', array(2), 'c', array(4))"),
            F.concat,
        ),
    )
    assert tuple(merged_df.first()) == (
        {"a": 1, "b": 5, "c": 4},
        {"a": [1, 2], "c": [4]},
    )


def test_cosine_is_null_for_zero_empty_or_incomplete_vectors(spark):
    pairs = [
        ([3.0, 4.0], [4.0, 3.0]),
        ([0.0], [1.0]),
        ([1.0, None], [1.0, 1.0]),
        ([], []),
    ]
    df = create_local_dataframe(spark, pairs, "a array<double>, b array<double>")
    similarities = [
        value for (value,) in df.select(vectors.cosine_similarity("a", "b")).collect()
    ]
    assert similarities == [pytest.approx(0.96), None, None, None]
