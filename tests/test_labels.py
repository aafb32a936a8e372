"""Column cleaning steps and field extraction."""

from faultline.operators.labels import clean_text_columns, count_extracted_fields, extract_field


def test_clean_text_columns_steps(spark):
    df = spark.createDataFrame(
        [(1, "  Échec  de\tconnexion ", None, "abc"), (2, "\t", "x", "Hello")],
        "id int, a string, b string, c string")
    out = clean_text_columns(df, {
        "a": ["strip", "strip_accents", "normalize_space", "lower"],
        "b": [("default", "none")],
        "c": ["uncapitalize"],
    }).orderBy("id").collect()
    assert [(r.a, r.b, r.c) for r in out] == [("echec de connexion", "none", "abc"),
                                              ("", "x", "hello")]
    nulls = clean_text_columns(df, {"a": ["strip_to_null"], "b": ["trim_to_empty"]}) \
        .orderBy("id").collect()
    assert [(r.a, r.b) for r in nulls] == [("Échec  de\tconnexion", ""), (None, "x")]


def test_extract_field_kinds(spark):
    df = spark.createDataFrame([("app.Fault003: user [46]: x",), ("no delimiters",), (None,)], "t string")
    got = df.select(
        extract_field("t", "before", ": ").alias("b"),
        extract_field("t", "before_last", ": ").alias("bl"),
        extract_field("t", "after", ": ").alias("a"),
        extract_field("t", "after_last", ": ").alias("al"),
        extract_field("t", "between", "[", "]").alias("bw"),
    ).collect()
    assert tuple(got[0]) == ("app.Fault003", "app.Fault003: user [46]", "user [46]: x", "x", "46")
    assert tuple(got[1]) == ("no delimiters", "no delimiters", "", "", None)
    assert tuple(got[2]) == (None, None, None, None, None)


def test_count_extracted_fields(spark):
    df = spark.createDataFrame([("04", "a.B: m"), ("04", "a.B: n"), ("05", "c.D"), ("05", None)],
                               "sys_code string, t string")
    got = sorted(tuple(r) for r in count_extracted_fields(
        df, "t", {"cls": ("before", ": ", None)}).collect())
    assert got == [("04", "cls", "a.B", 2), ("05", "cls", "c.D", 1)]


def test_strip_given_characters_literally(spark):
    df = spark.createDataFrame([("dxd-",)], "s string")
    got = clean_text_columns(df, {"s": [("strip_start", "d"), ("strip_end", "-d")]}).first().s
    assert got == "x"
