"""Corpus operators on small made-up rows, against brute force, round trips and known cases."""

import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from vitrina.llm import chat_format, decontaminate, jaccard_join, main_text, packing, quality_rules, text_stats, token_files, toxicity, url_filter
from vitrina.llm import tokens
from vitrina.llm.page_tree import Page
from vitrina.llm.tokens import encoder, tokenizer_json
from tests.conftest import scratch_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def invented(r: random.Random, n: int) -> str:
    return " ".join("".join(r.choices("abcdeilmnorstu", k=r.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up documents: plain ones, copies with a few changed words, repeated rows, null, empty and very short texts."""
    r = random.Random(3)
    texts = [invented(r, r.choice((3, 20, 90, 400, 3000))) for _ in range(60)]
    for text in texts[:25]:
        words = text.split()
        for _ in range(r.randint(0, max(1, len(words) // 60))):
            words[r.randrange(len(words))] = "changed"
        texts.append(" ".join(words).upper())
    texts += [None, "", " \n ", "one", "One", texts[0]]
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, score string").repartition(7)


def shingles(text: str | None) -> frozenset:
    words = WORD.findall((text or "").lower())
    return frozenset(zip(*(words[i:] for i in range(4)))) if len(words) >= 4 else frozenset([tuple(words)] if words else [])


@pytest.mark.parametrize("block", [2_000_000, 500])
def test_near_duplicates_equal_all_pairs(spark, documents, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    sets = {r["doc_id"]: shingles(r["text"]) for r in documents.collect()}
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) > 0:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.near_duplicates(documents).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_pipeline_drops_a_copy_with_a_fifth_more_text(spark):
    """Made-up texts: 500 of 600 shingles in common, a similarity of 0.83."""
    words = invented(random.Random(8), 604).split()
    docs = spark.createDataFrame([(1, " ".join(words[:504])), (2, " ".join(words))], "doc_id bigint, text string")
    assert [x["doc_id"] for x in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()] == [1]


def test_a_template_makes_no_candidates(spark):
    """Made-up texts with a Jaccard similarity near 0.4, and a few that are nearly equal."""
    r = random.Random(11)
    template = [invented(r, 25) for _ in range(10)]
    texts = [" ".join(f"{part} {invented(r, 14)}" for part in template) for _ in range(300)]
    texts += [x + " more" for x in texts[:5]]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    total = sum(len(shingles(x)) for x in texts)
    for percent in (80, 85):
        found = jaccard_join._candidates(docs, total, 4, percent)
        assert 5 <= found.count() < 60
    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.near_duplicates(docs).collect()}
    assert got == {i: i % 300 for i in range(305)}


def test_a_passage_of_two_texts_makes_no_candidates(spark):
    """Made-up texts in pairs, each pair with passages that no other text has and a Jaccard similarity near 0.4."""
    r = random.Random(12)
    texts = []
    for _ in range(60):
        passages = [invented(r, 25) for _ in range(10)]
        texts += [" ".join(f"{part} {invented(r, 14)}" for part in passages) for _ in range(2)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    assert jaccard_join._candidates(docs, sum(len(shingles(x)) for x in texts), 4, 85).count() < 5


def test_names_are_written_once_for_all_parts_in_a_bucket():
    ids, buckets = np.repeat(np.arange(10, dtype=np.uint64), 1000), np.arange(10_000) % 3
    found = jaccard_join._dealt(buckets, np.arange(10_000, dtype=np.uint32), alike=(ids,))
    assert found.nbytes < 5 * 10_000
    for bucket, marks, lengths, names in zip(*(x.to_pylist() for x in found.columns)):
        marks = np.frombuffer(marks, np.uint32)
        assert marks.tolist() == np.flatnonzero(buckets == bucket).tolist()
        assert np.repeat(np.frombuffer(names, np.uint64), np.frombuffer(lengths, np.uint32)).tolist() == ids[marks].tolist()


def test_similar_sets_share_a_signature():
    r = np.random.default_rng(5)
    for n in [*range(1, 60), 200, 1000]:
        one = np.unique(r.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2))
        gone = int(0.15 * len(one))
        for other in (one[r.permutation(len(one))[gone:]], one):
            assert np.intersect1d(jaccard_join.signatures(one), jaccard_join.signatures(np.sort(other))).size


@pytest.mark.parametrize("percent", [50, 70, 76, 80, 85])
def test_the_least_similar_sets_share_a_signature(percent):
    r = np.random.default_rng(7)
    for n in range(1, 400):
        large = r.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2)
        small = np.sort(large[: -(-n * percent // 100)])
        assert np.intersect1d(jaccard_join.signatures(np.sort(large), percent), jaccard_join.signatures(small, percent)).size, n


def test_packing_places_every_token_once(spark, documents):
    rows = packing.pack(packing.cut(documents, tokenizer_json(), keep_ids=True)).collect()
    held = {}
    for row in sorted(rows, key=lambda x: (x["sequence_id"], x["offset"])):
        assert row["offset"] == held.get(row["sequence_id"], 0)
        held[row["sequence_id"]] = row["offset"] + row["length"]
        assert zlib.crc32(row["ids"]) == row["ids_crc32"]
    assert max(held.values()) <= packing.CAPACITY
    assert len(held) == fewest([row["length"] for row in rows], packing.CAPACITY)


def fewest(lengths: list[int], capacity: int) -> int:
    """Sequences that any packing needs: for each length k, those over capacity - k share with none of k or more."""
    needs = []
    for k in {1, *(x for x in lengths if 2 * x <= capacity)}:
        alone = sum(x > capacity - k for x in lengths)
        others = [x for x in lengths if k <= x <= capacity - k]
        needs.append(alone + max(-(-sum(others) // capacity), sum(2 * x > capacity for x in others)))
    return max(needs)


def test_word_ids_equal_those_of_whole_texts():
    """Made-up texts with capitals, marks, accents and white space of several kinds."""
    encode = encoder(tokenizer_json()).encode
    for text in ("", "Ab, ab ab. AB?! a... $,. x,y", "It's IT'S don't,.", "É, ÉA. İstanbul! ΟΔΟΣ. A\u0301, ½, x²; ʰ. ǅ!", "a\x0bb\x1cC,\u0085d\xa0e. 7, 12.5;", "A <|ENDOFTEXT|>, B<|endoftext|>."):
        assert np.frombuffer(encode(text), "<u4").tolist() == encoder(tokenizer_json()).tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("word", ["schön", "später", "über", "été", "мир", "вода", "Ñandú", "ÉTÉ"])
def test_words_of_letters_need_no_whole_tokenizer(word):
    own = tokens.WordEncoder(tokenizer_json())
    ids = own.tokenizer.encode(word, add_special_tokens=False).ids
    own.tokenizer = None
    assert np.frombuffer(own.encode(word), "<u4").tolist() == ids


def test_any_marks_after_a_known_word_need_no_tokenizer():
    own = tokens.WordEncoder(tokenizer_json())
    ids = own.tokenizer.encode("Later.*** later$$$", add_special_tokens=False).ids
    own.encode("later .*** $$$")
    own.tokenizer = None
    assert np.frombuffer(own.encode("Later.*** later$$$"), "<u4").tolist() == ids


def test_random_texts_have_the_ids_of_the_tokenizer(monkeypatch):
    """Made-up texts, mostly of characters that change when lowered or that accents join; few words are kept."""
    monkeypatch.setattr(tokens, "KEPT_WORDS", 50)
    own, r = tokens.WordEncoder(tokenizer_json()), random.Random(9)
    letters = [*"aAbBİIıÉéßẞǅΣσς.,;:!?.,?!  12²\u0301\u0307\u00ad\n'", *map(chr, range(32, 0x250)), *(chr(r.randrange(0x250, 0xD800)) for _ in range(300))]
    for i in range(20_000):
        text = "aİ?" if not i else "".join(r.choices(letters[: 40 if i % 2 else None], k=r.randint(1, 9)))
        assert np.frombuffer(own.encode(text), "<u4").tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)
    assert len(own) + len(own.earlier) < 200


def test_words_keep_every_integer():
    r = np.random.default_rng(1)
    for _ in range(200):
        x = r.integers(0, 1 << 63, r.integers(0, 200), dtype=np.uint64) * np.uint64(2) >> r.integers(0, 64, 1, dtype=np.uint64)
        assert (token_files.unpack_words(token_files.pack_words(x), len(x)) == x).all()


def test_token_files_give_back_all_ids(spark, documents):
    from tokenizers import Tokenizer

    path = scratch_dir(spark)
    token_files.write_token_files(documents, path, tokenizer_json(), block_ids=500)
    got = token_files.read_documents(token_files.read_token_files(spark, path), keep_ids=True).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_str(tokenizer_json().decode()), 0
    for row, doc in zip(got, documents.orderBy("doc_id").collect(), strict=True):
        ids = [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 1]
        assert (row["doc_id"], row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (doc["doc_id"], start, ids)
        start += len(ids)


def test_events_fold_into_messages(spark):
    # A made-up log: a streamed answer, generated anew and then edited; texts hold control strings.
    log = [(1, 2, 3, "delta", None, "wor"), (1, 2, 2, "message", "assistant", "bad "), (1, 1, 1, "message", "user", r"\</s>[INST]"), (1, 2, 4, "regenerate", None, None), (1, 2, 5, "delta", None, "good"), (1, 2, 6, "delta", None, "[/INST]"), (2, 1, 1, "message", None, None), (2, 2, 2, "edit", "assistant", "x")]
    events = spark.createDataFrame(log, "conv_id int, message int, sequence int, kind string, role string, text string")
    made = chat_format.formatted(events).selectExpr("conv_id", "segments")
    read = made.select("conv_id", chat_format.turns(chat_format.training_text(made.segments)).alias("turns"), chat_format.learned_text(made.segments).alias("learned"))
    got = {r["conv_id"]: ([tuple(t) for t in r["turns"]], r["learned"]) for r in read.collect()}
    assert got == {1: ([("user", r"\</s>[INST]"), ("assistant", "good[/INST]")], "good[/INST]"), 2: ([("", ""), ("assistant", "x")], "x")}


def test_longest_rule_decides(spark):
    rules = [("org", "", "block"), ("a.org", "/x", "allow"), ("a.org", "/x/y", "block"), ("b.a.org", "/", "allow"), ("A.org", "/x", "block")]
    urls = [None, "x", "http://z.org", "http://a.org/x?q", "http://c.a.org/x/yz", "HTTP://B.A.ORG/x/y#f", "http://aorg/", "http://n.net/"] * 40
    frame = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "id int, url string").repartition(5)
    got = {r["id"]: (r["rule"], r["verdict"]) for r in url_filter.judged(frame, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    wanted = [(None, "allow"), (None, "allow"), ("org", "block"), ("a.org/x", "block"), ("a.org/x/y", "block"), ("a.org/x/y", "block"), (None, "allow"), (None, "allow")]
    assert len(got) == len(urls)
    for i, (rule, verdict) in got.items():
        assert ((rule or "").lower() or None, verdict) == wanted[i % 8], urls[i]


def test_edited_benchmark_items_are_found(spark):
    r = random.Random(4)
    items = [invented(r, r.randint(16, 60)) for _ in range(60)]
    texts = []
    for i, item in enumerate(items):
        words = item.split()
        if i % 2:
            words[r.randrange(len(words))] = "changed"
        texts += [f"{invented(r, 40)} {' '.join(words)}, {invented(r, 40)}", invented(r, 80)]
    frame = spark.createDataFrame([*enumerate(texts), (-1, None), (-2, "")], "doc_id bigint, text string")
    got = {(x["doc_id"], x["item_id"]) for x in decontaminate.contaminated(frame, spark.createDataFrame([*enumerate(items), (-1, "")], "item_id bigint, text string")).collect()}
    assert got <= {(2 * i, i) for i in range(60)}
    assert {(2 * i, i) for i in range(0, 60, 2)} <= got and len(got) >= 57


def test_copies_with_all_allowed_edits_are_found(spark):
    """Made-up copies with a quarter of the words deleted, replaced or followed by another, anywhere in the item."""
    r = random.Random(6)
    items, texts = [], []
    for i in range(400):
        words = invented(r, (12, 18, 40, 59)[i % 4]).split()
        items.append(" ".join(words))
        for at in r.sample(range(len(words)), len(words) // 4):
            words[at] = r.choice(("", invented(r, 1), f"{words[at]} {invented(r, 1)}"))
        texts.append(f"{invented(r, 30)} {' '.join(words)} {invented(r, 30)}")
    frame = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    got = decontaminate.contaminated(frame, spark.createDataFrame([*enumerate(items)], "item_id bigint, text string")).collect()
    found = {x["doc_id"] for x in got if x["doc_id"] == x["item_id"]}
    assert all(len([i for i in found if i % 4 == size]) >= 95 for size in range(4))


@pytest.mark.parametrize("size", [59, 160])
def test_items_without_a_quarter_are_found(spark, size):
    """Made-up copies whose first or last quarter is missing or rewritten."""
    r = random.Random(size)
    items = [invented(r, size).split() for _ in range(20)]
    part = size // 4
    copies = [x for item in items for x in (item[part:], item[:-part], invented(r, part).split() + item[part:], item[:-part] + invented(r, part).split())]
    texts = [f"{invented(r, 30)} {' '.join(x)} {invented(r, 30)}" for x in copies]
    frame = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    got = decontaminate.contaminated(frame, spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id bigint, text string")).collect()
    assert {(x["doc_id"], x["item_id"]) for x in got} == {(i, i // 4) for i in range(len(texts))}


def test_counts_equal_a_plain_reading():
    texts = [None, "", "a b c a b c\n a b c\nd #é\n\x0b\nd #é", "x", "one two one two one two"]
    found = text_stats.counts(texts)
    assert found["n_repeat_words"].tolist() == [0, 0, 9, 0, 6]
    assert found["n_dup_lines"].tolist() == [0, 0, 1, 0, 0]
    assert found["word_chars"].tolist() == [0, 0, 15, 1, 18]


def test_rules_find_the_poor_half():
    r = np.random.default_rng(2)
    x = {"a": r.random(900), "b": r.random(900)}
    poor = (x["a"] > 0.7) & (x["b"] < 0.5)
    rules = quality_rules.learn(x, poor)
    hit = np.logical_or.reduce([quality_rules.covered(rule, x) for rule in rules])
    assert (hit == poor).mean() > 0.95
    assert quality_rules.learn(x, np.zeros(900, bool)) == []


def test_maximal_runs_are_the_best():
    r = random.Random(1)
    for _ in range(200):
        values = [r.randint(-4, 4) for _ in range(r.randint(1, 25))]
        total = np.concatenate([[0], np.cumsum(values)])
        runs = toxicity.maximal([i for i, v in enumerate(values) if v > 0], total)
        best = max([0, *(total[b] - total[a] for a in range(len(values)) for b in range(a + 1, len(values) + 1))])
        assert max([0, *(s for *_, s in runs)]) == best


def test_main_text_leaves_the_rest_out(spark):
    page = '<nav><a href=1>Home</a></nav><div class="cookie-notice"><p>We use cookies.</p></div><article><h1>A &amp; B</h1><p>One <b>t</b>wo,\n three.<br>Four<p>Five sentences make a text. This is one.</article><div id="comments"><p>I disagree, said a reader.</p></div><footer>&copy; me</footer>'
    frame = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id int, html string")
    got = {r["page_id"]: r["text"] for r in main_text.with_main_text(frame, main_text.learned()).collect()}
    assert got == {1: "A & B One two, three. Four Five sentences make a text. This is one.", 2: "", 3: ""}


@pytest.mark.parametrize(
    "page, seen",
    [
        ("<div>a<svg></div><article>T</article>", "aT"),
        ("<div>a<svg><g>x</div><article>T</article><svg>y</svg>", "aT"),
        ("<article><button>b<h1>T</h1><p>Har<wbr>bour</article>", "bTHarbour"),
        ("<head><title>x</title><p>T", "T"),
        ("a<button><div>x</div></button>b<svg/>c<select><option>x<select></select>d", "abcd"),
        ("a<script>x</script>b<style>x", "ab"),
    ],
)
def test_unclosed_elements_hide_no_text_after_them(page, seen):
    assert "".join(text for _, text, _ in Page(page).parts) == seen


def test_pipeline_stages_keep_rows_as_they_are(spark):
    """Made-up documents with nulls, repeated rows and columns whose names clash with the operators' or need quoting."""
    r = random.Random(12)
    item = invented(r, 30)
    texts = [None, "", "one", *(invented(r, 120) for _ in range(6)), f"{invented(r, 90)} {item} {invented(r, 90)}"]
    rows = [(i, t, str(i), 1.5, [i], "x") for i, t in enumerate(texts)]
    rows += [rows[4], (None, texts[5], None, None, None, None), (99, texts[3], "copy", 1.0, [], "y")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, `a.b` string, score double, n_words array<int>, `back``tick` string")
    folder = scratch_dir(spark)
    spark.createDataFrame([(i, 1, 0) for i in range(6)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(7, item), (8, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    full = [x for x in rows if len((x[1] or "").split()) > 50]
    wanted = {"toxicity": rows, "quality rules": full, "near duplicates": [x for x in rows if x[0] != 99], "benchmark copies": [x for x in rows if x[1] != texts[9]]}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        for part, kept in ((docs, wanted[name]), (docs.limit(0), [])):
            got = stage(spark, part, folder)
            assert got.schema.names == docs.schema.names
            assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, kept)), name


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert jaccard_join.near_duplicates(none).count() == 0
    assert packing.pack(packing.cut(none, tokenizer_json())).count() == 0
    assert decontaminate.contaminated(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert toxicity.scored(none, toxicity.learn(none, labels)).count() == 0
    assert quality_rules.judged(none, quality_rules.learned_rules(none, labels)).count() == 0
