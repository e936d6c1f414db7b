"""The comparison of sources on small made-up documents, against a plain computation."""

import random
import re
from collections import Counter, defaultdict

import pytest

from vitrina.llm import source_audit

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "lang string, source string, text string, term string, count string"


def plain(rows, least: int, top: int) -> set[tuple]:
    """All result rows, computed one by one."""
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ((x or "" for x in row) for row in rows):
        found = TERM.findall(re.sub("[A-Z]", lambda x: x[0].lower(), text))
        counts[lang, source].update(found)
        documents[lang].update(set(found))
    out = set()
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in documents[lang].items() if n >= least]
        sources = {s: counts[lang, s] for of, s in counts if of == lang}

        def shares(count: Counter) -> dict[str, int]:
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        every = shares(sum(sources.values(), Counter()))
        each = {s: shares(c) for s, c in sources.items()}
        for s in sources:
            pairs = [(sum(abs(each[s][t] - each[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(each[s][t] - every[t], t) for t in kept if sources[s][t] and each[s][t] > every[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                ordered = sorted(found, key=lambda x: (-x[0], x[1].encode()))[: top if part == "term" else None]
                out |= {(lang, s, part, item, value, i + 1) for i, (value, item) in enumerate(ordered)}
    return out


@pytest.mark.parametrize("cells", [source_audit.MATRIX_CELLS, 20])
def test_sources_equal_a_plain_comparison(spark, monkeypatch, cells):
    """With few cells the terms and the sources are dealt to many tasks."""
    monkeypatch.setattr(source_audit, "MATRIX_CELLS", cells)
    monkeypatch.setattr(source_audit, "HELD_TERMS", 300)
    r = random.Random(5)
    words = ["a", "B", "b", "é", "É", "straße", "x1y", "naïve-té", "日本", "z z", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [(r.choice(["en", "de", None, ""]), r.choice(["s", "t", "ü", None]), " ,\n"[i % 3].join(r.choices(words, k=r.randint(0, 60)))) for i in range(300)]
    rows += [("en", "silent", None), ("en", "silent", ""), ("xx", "s", "rare words"), ("xx", "t", "1 2"), ("one", "s", "a"), *rows[:20]]
    frame = spark.createDataFrame([(*x, "more", "columns") for x in rows], SCHEMA).repartition(4)
    got = source_audit.compared(frame, least_documents=10, top=6).select("lang", "source", "part", "item", "value", "rank").collect()
    assert len(got) == len(set(got)) and {tuple(x) for x in got} == plain(rows, 10, 6)


def test_no_documents(spark):
    assert source_audit.compared(spark.createDataFrame([], SCHEMA)).count() == 0
