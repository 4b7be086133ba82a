import random

from meterframe.llm import spelling


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def by_brute_force(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    found = {}
    for word, n in words.items():
        around = sorted((-m, w) for w, m in words.items() if near(word, w))
        form = around[0][1] if around and -around[0][0] >= 5 * n else None
        found[word] = [form, n, len(around), words.get(form)]
    for word, row in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        row.insert(1, root)
    return found


def test_forms_as_by_brute_force(spark):
    draw = random.Random(5)
    words = ["".join(draw.choices("abiqé", k=draw.randint(5, 8))) for _ in range(500)]
    words += [w[:3] + w[4:] for w in words] + [w + "a" for w in words] + ["aaaaaaa", "aaaaaa", "ÿÀßßßß", "ÿÀßßß×ß", "x" * 5000, "x" * 5001]
    counts = {w: draw.choice([1, 5, 6, 30, 160, 1000, 10**6]) for w in words}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {r.word: [r.form, r.root, r.n, r.n_near, r.form_n] for r in spelling.spelling_forms(table).collect()}
    assert found == by_brute_force(counts)
    assert any(row[0] and row[0] != row[1] for row in found.values())
    assert spelling.spelling_forms(table.where("false")).count() == 0


def test_words_are_runs_of_latin_letters(table):
    rows = table([(1, "Über über ÜBER, don't\nDON't x1y"), (2, None), (3, ""), (4, "Łódź naïve"), (1, "x")])
    found = {r.word: r.n for r in spelling.count_words(rows).collect()}
    assert found == {"Über": 2, "über": 1, "don": 2, "t": 2, "x": 2, "y": 1, "ód": 1, "naïve": 1}
