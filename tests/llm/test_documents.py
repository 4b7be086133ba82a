import os
import re

import pytest
from pyspark.sql import functions as F

from meterframe.llm import language, quality, surrogates
from meterframe.llm.queries import documents, held_out


def test_measures_as_by_plain_python(table, spark):
    long = " ".join(f"w{i}" for i in range(12))
    texts = [None, "", " \n\t", "one", "a b\na b\n \n\nc #*$", f"{long} x {long}", "go " * 40, "é | ß\x0bx\ny", "same line\nsame line\nsame line"]
    for row in quality.measure(table(list(enumerate(texts)))).collect():
        text = texts[row.doc_id] or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        windows, gone = [tuple(words[i : i + 8]) for i in range(len(words) - 7)], set()
        for i, w in enumerate(windows):
            if windows.count(w) > 1:
                gone.update(range(i, i + 8))
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(gone))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected, text


def test_cascade_keeps_the_same_whatever_the_order(table):
    clean = "These are plain words of a sentence that nobody would mind at all."
    rows = quality.measure(table([(1, clean), (2, "again &&& been *** cold ### done"), (3, "BUY!! NOW!! AND!! HERE!!"), (4, None), (5, f"{clean}\n" * 9)]))
    rules = quality.default_rules()
    for order in (rules, rules[::-1]):
        found = {r.doc_id: r.rejected_by for r in quality.cascade(rows, order, rows).collect()}
        assert found[1] is None and found[2] == "symbols" and found[3] == "shouting" and found[5] == "repeated lines"
    assert quality.cascade(rows.where("false"), rules, rows.where("false")).count() == 0


def test_held_out_texts_get_their_language(spark):
    docs = documents(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    model = language.fit(docs.where(~held_out(F.col("doc_id"))))
    found = docs.where(held_out(F.col("doc_id"))).withColumn("p", language.predict(spark, F.col("text"), model))
    right, rejected = found.select(F.avg((F.col("p.lang") == F.col("lang")).cast("int")), F.sum(F.col("p.rejected").cast("int"))).first()
    assert right > 0.95 and rejected == 0
    odd = spark.createDataFrame([(None,), ("",), ("12 34 !",), ("Совсем другое письмо и другие слова",)], "text string")
    rows = odd.select(language.predict(spark, F.col("text"), model).alias("p")).collect()
    assert [r.p.lang for r in rows[:3]] == ["und"] * 3 and all(r.p.rejected and 0 <= r.p.score <= 1 for r in rows)


@pytest.mark.parametrize("unknown", ["de", "en"])
def test_texts_in_an_unknown_language_of_the_same_script_are_rejected(spark, unknown):
    docs = documents(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    model = language.fit(docs.where(F.col("lang") != unknown))
    found = docs.select("lang", language.predict(spark, F.col("text"), model).alias("p")).where("p.lang <> 'und'")
    shares = {r[0]: r[1] for r in found.groupBy(F.col("lang") == unknown).agg(F.avg(F.col("p.rejected").cast("int"))).collect()}
    assert shares[True] > 0.95 and shares[False] < 0.02


def test_copies_of_one_text_do_not_crowd_out_the_others(spark, monkeypatch):
    learnt = []
    monkeypatch.setattr(language, "learn", lambda counts, names, *_: learnt.append((counts.shape[0], sorted(names.tolist()))))
    rows = [("the same words again and again", "en")] * 500 + [(f"other words {'x' * i}", "en") for i in range(30)] + [("ein Satz", "de")] * 500
    language.fit(spark.createDataFrame(rows, "text string, lang string"), per_language=10)
    assert learnt == [(11, ["de"] + ["en"] * 10)]


def test_surrogates_have_the_format_of_the_values(table):
    # The names, numbers and the token are made up for this test.
    text = ('Mr. John Smith, Frau Weber: jo.Smith7@mail.example.org, +1 (017) 555-7713, 10.20.30.40, 123-45-6789, '
            '4111 1111 1111 1111, token = "2abc3ff2ca8fb1e4c565a0eb63815530a948bdde"; version 2.0.')
    rows = table([(1, text), (2, "Again Mr. John Smith, or jo.Smith7@mail.example.org."), (3, None), (4, ""), (5, "no data"), (1, text)])
    found = surrogates.replace_personal_data(rows, "key").collect()
    first = next(r for r in found if r.doc_id == 1)
    assert len(found) == 6 and first.n_replaced == 8
    for value in ("John", "Weber", "Smith7", "555-7713", "10.20.30.40", "123-45-6789", "4111 1111", "2abc3ff2"):
        assert value not in first.text
    assert re.fullmatch(
        r'Mr\. [A-Z][a-z]{3} [A-Z][a-z]{3}h, Frau [A-Z][a-z]{3}r: [a-z]{2}\.[A-Z][a-z]{4}\d@\w+\.example\.com, \+1 \(\d{3}\) \d{3}-\d{4}, '
        r'2[45]\d\.\d+\.\d+\.\d+, \d{3}-\d{2}-\d{4}, \d{4} \d{4} \d{4} \d{4}, token = "[0-9a-f]{40}"; version 2\.0\.', first.text)
    again = next(r for r in found if r.doc_id == 2).text
    assert again[10:].split(",")[0] == first.text[4:].split(",")[0]
    assert {r.doc_id: r.text for r in found}[3] is None and {r.doc_id: r.text for r in found}[5] == "no data"


def test_surrogates_never_clash(spark):
    values = spark.createDataFrame([(f"{i:03}-00-0000",) for i in range(300)] + [("Al",), ("El",), ("Il",), ("Ol",)], "value string")
    found = surrogates.assign(values, "key").collect()
    assert len({r.surrogate for r in found}) == 304 and not {r.surrogate for r in found} & {r.value for r in found}


def test_no_value_is_missed_for_want_of_a_hint(table):
    # All of these are made up for this test.
    values = ["a@b.org", "a1b2c3d4e5f6" * 3, "8.8.8.8", "+1 2 34 56", "0170 5557713", "fe80::1", "::1", "1:2:3:4:5:6:7:8",
              "DE00 1234 5678 9012 3456 00", "GB00ABCD12345678901234", "123-45-6789", "4111 1111 1111 1111", *[
        f"{title} Weber" for title in ("Mr.", "Mrs", "Ms", "Dr.", "Mme", "Sr.", "Sra.", "Herr", "Frau", "Madame", "Monsieur", "Señor", "Señora",
                                       "Господин", "Госпожа")]]
    found = surrogates.replace_personal_data(table([(i, f"so {v} it is") for i, v in enumerate(values)]), "key").collect()
    assert [values[r.doc_id] for r in found if r.n_replaced != 1] == []


def test_one_person_or_number_has_one_surrogate(table):
    # The names and numbers are made up for this test.
    rows = table([
        (1, "Dr. Anna Weber came. Anna Weber spoke, then Weber's friend; Webers and Annaberg."), (2, "Frau Weber, 4111 1111 1111 1111"),
        (3, "4111111111111111 or +49 170 555 7713"), (4, "+491705557713"), (5, "Anna and Weber have no title here")])
    found = {r.doc_id: r.text for r in surrogates.replace_personal_data(rows, "key").collect()}
    given, surname = re.fullmatch(r"Dr\. (\w+a) (\w+r) came\. \1 \2 spoke, then \2's friend; \2s and Annaberg\.", found[1]).groups()
    assert given != "Anna" and surname != "Weber"
    name, card = found[2].split(", ")
    other_card, phone = found[3].split(" or ")
    assert name == f"Frau {surname}" and card.replace(" ", "") == other_card != "4111111111111111"
    assert phone.replace(" ", "") == found[4] != "+491705557713" and re.fullmatch(r"\+49 \d{3} \d{3} \d{4}", phone)
    assert found[5] == "Anna and Weber have no title here"


def test_no_part_of_a_name_or_address_survives_in_any_script(table):
    # The names and addresses are made up for this test.
    names = ["Νίκος Παππάς", "Şğıç Öztürk", "Łuśż Wiśniewski", "Jörg Weiß", "Їжак Ґудзь", "Արամ Սարգսյան", "Đorđe Žižić"]
    rows = [(i, f"Dr. {name} of {name.replace(' ', '.').lower()}@mail.example.org") for i, name in enumerate(names)]
    for row in surrogates.replace_personal_data(table(rows), "key").collect():
        new = re.fullmatch(r"Dr\. (\S+) (\S+) of (\S+)\.(\S+)@\w+\.example\.com", row.text).groups()
        old = names[row.doc_id].split()
        for made, real in zip(new, [*old, *(part.lower() for part in old)], strict=True):
            same = sum(a == b for a, b in zip(made[:-1], real[:-1], strict=True))
            assert len(made) == len(real) and same <= len(real) // 2 and made != real, row.text


def test_columns_named_like_those_of_surrogates_stay(spark):
    # The address is made up for this test.
    rows = spark.createDataFrame([("a@b.org", 7, 8, 9, 10), ("none", 7, 8, 9, 10)], "text string, n_replaced int, new int, a int, row int")
    found = surrogates.replace_personal_data(rows, "key").collect()
    assert sorted(r.n_replaced_ for r in found) == [0, 1] and {tuple(r)[1:5] for r in found} == {(7, 8, 9, 10)}
    assert surrogates.replace_personal_data(rows.where("false"), "key").count() == 0


def test_columns_named_like_measures_stay(spark):
    row = quality.measure(spark.createDataFrame([("two words", 7, 8)], "text string, n_words int, counts int")).first()
    assert row.asDict() == {"text": "two words", "n_words_": 7, "counts": 8, "n_words": 2, "word_chars": 8, "n_symbols": 0, "n_dup_lines": 0,
                            "n_repeat_words": 0}
