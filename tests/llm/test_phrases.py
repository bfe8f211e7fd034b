"""Collocations against a plain count of all phrases."""

import re
from collections import Counter, defaultdict

import pytest

from folders import sf_dir
from repeatlens.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Made-up texts: phrases across marks and line breaks, languages missing, ties, overlaps, other blanks, nothing at all.
ODD = [
    ("en", "New York City. New  York\tCity, new york; York new"), ("en", "NEW YORK city\nnew york\x0bcity a\x1cb a\x1cb\xa0c"), (None, "new york new york"),
    ("und", "new york!"), ("de", None), ("de", ""), ("fr", " \t\n.,;"), ("fr", "ha ha ha ha ha ha"), ("en", "漢字 かな 漢字 かな é É É"), ("en", "x " * 20000), ("xx", "a\x00b c"),
]


def expected(rows, min_count, top=2000):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        rows = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < min_count:
                continue
            score, k = min((1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            rows.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        longer = {}
        for phrase, a in f.items():
            if len(phrase) == 3 and a >= min_count:
                for part in (phrase[:2], phrase[1:]):
                    longer[" ".join(part).encode()] = max(a, longer.get(" ".join(part).encode(), 0))
        rows = sorted(r for r in rows if 100 * longer.get(r[2], 0) < 50 * -r[1] or r[2] not in longer)
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score) for i, (score, a, p, left, right) in enumerate(rows[:top])]
    return sorted(out)


@pytest.mark.parametrize("min_count", [1, 2, 10])
def test_made_up_rows(spark, min_count):
    docs = spark.createDataFrame([(lang, text, "x", 1) for lang, text in ODD], "lang string, text string, phrase string, words int")
    assert sorted(map(tuple, phrases.collocations(docs, min_count=min_count).collect())) == expected(ODD, min_count)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_stored_documents(spark, folder):
    docs = spark.read.parquet(f"{sf_dir(folder)}/documents.parquet")
    want = expected([(r["lang"], r["text"]) for r in docs.collect()], 10)
    assert sorted(map(tuple, phrases.corpus_collocations(spark, sf_dir(folder)).collect())) == want and want


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
