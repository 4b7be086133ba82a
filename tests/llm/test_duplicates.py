import random
from collections import Counter

import numpy as np

from meterframe.llm import line_dedup, near_duplicates, substring_dedup

RNG = random.Random(4)


def prose(n):
    """Made-up words; four letters, so chance repeats of long runs don't occur."""
    return ["".join(RNG.choice("abcdefghij") for _ in range(4)) for _ in range(n)]


def passages():
    shared, base = prose(60), prose(200)
    near = base.copy()
    near[100] = "changed"
    return [
        (1, " ".join(base)), (2, "\n".join(base)), (3, " ".join(near)), (4, " ".join(prose(50) + shared + prose(50))),
        (5, " ".join(shared[:40] + prose(9))), (6, " ".join(prose(5) + shared[20:])), (7, "word " * 90), (8, None), (9, ""),
        (10, " \n"), (11, "few words only"), (12, "few words only"), (None, " ".join(base)), (13, " ".join(shared[:34])),
        (14, " ".join(prose(30) * 3)),
    ]


def test_repeated_windows_go_as_by_brute_force(table):
    rows = passages()
    found = {r.doc_id: r for r in substring_dedup.remove_repeated(table(rows)).collect()}
    windows = Counter(tuple(w[i : i + 35]) for k, t in rows if k for w in [(t or "").split()] for i in range(len(w) - 34))
    for doc_id, text in rows:
        if doc_id is None:
            continue
        words, gone = (text or "").split(), set()
        for i in range(len(words) - 34):
            if windows[tuple(words[i : i + 35])] > 1:
                gone.update(range(i, i + 35))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (found[doc_id].n_words, found[doc_id].n_removed, found[doc_id].kept) == (len(words), len(gone), kept)
    assert found[None].n_removed == 0


def jaccard(a, b):
    a, b = ({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in (a.split(), b.split()))
    return len(a & b) / len(a | b) if a and b else 0


def test_links_and_groups_as_by_brute_force(table, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 7)  # so that the large group spans blocks
    base, rows = prose(300), [(i, t) for i, t in passages() if i]
    for i in range(20, 50):
        copy = base.copy()
        copy[RNG.randrange(300)] = "x"
        copy[RNG.randrange(300)] = "y"
        rows.append((i, " ".join(copy)))
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(table(rows)).collect()}
    texts = {i: t or "" for i, t in rows}
    for i in texts:
        links = [j for j in texts if j != i and jaccard(texts[i], texts[j]) >= 0.8]
        assert found[i].n_links == len(links)
        assert all(found[j].group_id == found[i].group_id for j in links)
        assert links or found[i].group_id == i
    assert {found[i].group_id for i in range(20, 50)} == {20}


def test_prefix_is_shortened_until_the_recall_is_met():
    depth = near_duplicates.prefix_depth(0.8, 0.999)
    assert 1 - (1 - 0.8**depth) ** near_duplicates.TREES >= 0.999 > 1 - (1 - 0.8 ** (depth + 1)) ** near_duplicates.TREES


def test_lines_in_common_go_from_the_later_document(table):
    a = ["the first line has some words", "a second line of the text", "and here is a third one"]
    rows = [
        (1, "\n".join(a)), (2, "\n".join(["my own words come first", *a, "", "my own words come last"])),
        (3, "\n".join([a[2], "something of my own stands here", a[0]])), (4, "short\nlines"), (5, "short\nlines too"), (6, None), (7, ""),
        (None, a[0]),
    ]
    found = {r.doc_id: r for r in line_dedup.remove_common_lines(table(rows)).collect()}
    assert found[1].text == rows[0][1] and found[None].text == a[0]
    assert found[2].text == "my own words come first\n\nmy own words come last" and found[2].lines_deleted == 3
    # The order differs, so only one of the two lines is aligned.
    assert found[3].lines_deleted == 1 and "something of my own stands here" in found[3].text
    assert found[4].text == "short\nlines" and found[5].text == "short\nlines too"
    assert found[6].text is None and found[7].text == ""


def test_copies_go_whole_though_their_lines_stand_elsewhere_first(table):
    short = ["one thing", "two things", "three things", "four things"]
    block = ["a long line stands at the top", "see below", "another long line ends the block"]
    rows = [
        (1, f"{short[0]}\nsome words of the first text"), (2, f"words of the second text here\n{short[1]}"), (3, f"{short[3]}\n{short[2]}"),
        (4, "\n".join(short)), (5, "\n".join(short)), (6, "see below\nfor what the sixth text says"), (7, "\n".join(block)),
        (8, "\n".join(["only the eighth text says this", *block])), (9, "again\n" * 6), (10, "again\n" * 6),
    ]
    found = {r.doc_id: r for r in line_dedup.remove_common_lines(table(rows)).collect()}
    assert {i for i, r in found.items() if r.lines_deleted} == {5, 8, 10}
    assert found[5].text == found[10].text.strip() == "" and found[8].text == "only the eighth text says this"


def test_blocks_in_common():
    assert line_dedup.common_blocks([1, 2, 3, 9, 4, 2], [7, 2, 3, 4, 2]) == [(1, 3), (4, 6)]
    assert line_dedup.common_blocks([5, 5, 6, 6], [5, 5, 5, 6]) == [(0, 2), (3, 4)]
    assert line_dedup.common_blocks([1], []) == []


def test_excerpts_of_shared_lines_align_like_whole_documents():
    for _ in range(300):
        mine, theirs = ([RNG.randrange(k) for _ in range(RNG.randrange(1, 14))] for k in (9, 12))
        whole = line_dedup.common_blocks(mine, theirs)
        here, there = line_dedup.LineIndex(np.array(mine)).shared(np.array(theirs))
        assert here.tolist() == [i for i, x in enumerate(mine) if x in theirs] and there.tolist() == [i for i, x in enumerate(theirs) if x in mine]
        some, places = line_dedup.excerpt(np.array(mine), here, "gap")
        found = line_dedup.common_blocks(some, line_dedup.excerpt(np.array(theirs), there, "other gap")[0])
        assert [(places[first], places[end - 1] + 1) for first, end in found] == whole


def test_a_long_page_with_many_partners(table, monkeypatch):
    """Short texts before and after the page have lines of it; they meet it in several chunks."""
    monkeypatch.setattr(line_dedup, "CHUNK_LINES", 20)
    page = [" ".join(prose(6)) for _ in range(120)]
    rows = [(i, f"{page[i]}\n{page[i + 1]}\n{' '.join(prose(7))}") for i in range(0, 40, 2)]
    rows += [(100, "\n".join(page))] + [(101 + i, f"{page[i]}\n{' '.join(prose(7))}\n{page[i + 1]}") for i in range(60, 100, 2)]
    found = {r.doc_id: r.text for r in line_dedup.remove_common_lines(table(rows)).collect()}
    for i, text in rows:
        lines = text.split("\n")
        assert found[i] == ("\n".join(page[40:]) if i == 100 else lines[1] if i > 100 else text)


def test_longest_rising_series():
    assert line_dedup.aligned([(0, 5), (1, 1), (2, 2), (3, 0), (4, 3)]) == [(1, 1), (2, 2), (4, 3)]
    assert line_dedup.aligned([]) == []


def test_empty_tables(table):
    none = table([(1, "a")]).where("false")
    assert substring_dedup.remove_repeated(none).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0
    assert line_dedup.remove_common_lines(none).count() == 0


def test_columns_named_like_those_of_line_dedup_stay(spark):
    same = "a line of more than five words\n"
    rows = spark.createDataFrame([(1, same, 7, 8, 9), (2, same + "own", 7, 8, 9)], "doc_id long, text string, gone int, new int, lines_deleted int")
    found = line_dedup.remove_common_lines(rows).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(1, same, 7, 8, 9, 0), (2, "own", 7, 8, 9, 1)] and found[0].lines_deleted_ == 0
