"""Corpus operators against brute-force versions, on small tables with nulls,
empty and long texts, ties, repeated rows and extra columns. All texts are
made up for the tests."""

import hashlib
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fundlens.llm import (
    byte_bpe,
    exact_dedup,
    language,
    near_dedup,
    packing,
    quality_rules,
    substring_dedup,
    token_files,
    toxicity,
    url_rules,
)
from fundlens.llm.tokens import tokenizer_file, word_tokenizer
from fundlens.llm.words import hash_words
from fundlens.operators import similarity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, digest int, place int"


def words(seed: int, count: int, vocabulary: int = 4000) -> list[str]:
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}é" for _ in range(count)]


def edited(text: list[str], seed: int, edits: int) -> list[str]:
    pick, text = random.Random(seed), list(text)
    for _ in range(edits):
        text[pick.randrange(len(text))] = f"edit{pick.randrange(10**9)}"
    return text


def corpus() -> list[str | None]:
    base, passage = words(1, 220), words(2, 60)
    texts = [None, "", " \t\n", "one", "ONE", "a b c d", "a b c d", "x " * 90, "y" * 5000, "  lead\n\nand  trail \n"]
    texts += [" ".join(base), "\n ".join(base), " ".join(base)]
    texts += [" ".join(edited(base, k, 1 + k % 7)) for k in range(24)]
    texts += [" ".join(words(50 + k, 70) + passage + words(90 + k, 40)) for k in range(4)]
    return texts + [" ".join(words(200 + k, 120)) for k in range(8)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "en", "s", 1, "clash", 1, 2) for k, text in enumerate(corpus())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: text.substr(1, 1)])
@pytest.mark.parametrize("shares", [1024, 3])
def test_exact_copies(docs, nothing, digest, shares):
    """Also when a digest is shared by different texts, and when keys are salted."""
    groups = {}
    for k, text in enumerate(corpus()):
        groups.setdefault("".join((text or "").split()), []).append((-len(text or ""), k))
    expected = {k: (min(g)[1], len(g), min(g)[1] == k) for g in groups.values() for _, k in g}
    found = exact_dedup.group_copies(docs, digest=digest, shares=shares).collect()
    assert {r.id: (r.keep_id, r.group_size, r.kept) for r in found} == expected
    assert len(found) == len(expected)
    assert exact_dedup.group_copies(nothing).count() == 0


def shingles(text: str | None) -> frozenset:
    found = (text or "").replace("ONE", "one").split()
    return frozenset(tuple(found[k : k + 5]) for k in range(len(found) - 4)) or frozenset([tuple(found)] if found else [])


@pytest.mark.parametrize("few", [8, 2])
def test_near_copies(docs, nothing, few, monkeypatch):
    """few = 2: most buckets count as crowded and compare by shared edits."""
    monkeypatch.setattr(near_dedup, "FEW_MEMBERS", few)
    sets = [shingles(text) for text in corpus()]
    label = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    found = {r.id: (r.size, r.component) for r in near_dedup.near_duplicate_groups(docs).collect()}
    assert found == {k: (len(s), label[k]) for k, s in enumerate(sets)}
    assert near_dedup.near_duplicate_groups(nothing).count() == 0


@pytest.mark.parametrize("full", [False, True])
def test_repeated_passages(docs, nothing, full, monkeypatch):
    """full: also when the sketch takes every window for repeated."""
    if full:
        cells = np.full(substring_dedup.SKETCH_ROWS << substring_dedup.SLICE_BITS - 3, 255, np.uint8)
        monkeypatch.setattr(substring_dedup, "repeated_cells", lambda texts, length: cells)
    texts = [(text or "").split() for text in corpus()]
    length = substring_dedup.WINDOW_WORDS
    seen = Counter(tuple(t[k : k + length]) for t in texts for k in range(len(t) - length + 1))
    expected = {}
    for n, t in enumerate(texts):
        gone = {p for k in range(len(t) - length + 1) if seen[tuple(t[k : k + length])] > 1 for p in range(k, k + length)}
        expected[n] = (len(t), len(gone), [w for k, w in enumerate(t) if k not in gone])
    found = substring_dedup.remove_repeated_passages(docs, carry=("id", "place")).collect()
    assert {r[0]: (r.n_words, r.n_removed, (r.text or "").split()) for r in found} == expected
    untouched = {r[0]: r.text for r in found if not r.n_removed}
    assert all(corpus()[k] == text for k, text in untouched.items())
    assert substring_dedup.remove_repeated_passages(nothing).count() == 0


def test_sketch_keeps_up_with_the_corpus(spark):
    """Of texts without repeats hardly a window is taken for repeated, and on
    ten times as many about the same share."""
    length, shares = substring_dedup.WINDOW_WORDS, []
    for count in (400, 4000):
        texts = [" ".join(words(k, 300, 10**9)) for k in range(count)]
        sketch = substring_dedup.repeated_cells(spark.createDataFrame([(t,) for t in texts], "text string"), length)
        windows = substring_dedup.Windows(hash_words(pa.array(texts)), length)
        shares.append(substring_dedup.maybe_repeated(windows, sketch).mean())
    assert max(shares) < 0.05 and abs(shares[0] - shares[1]) < 0.03


def reference_ids(text: str | None) -> list[int]:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file()).encode(text or "", add_special_tokens=False).ids


def test_packing(docs, nothing):
    pieces = packing.pack_documents(docs, tokenizer_file(), longest=256).collect()
    whole = {}
    for p in sorted(pieces, key=lambda p: (p.id, p.start)):
        got = whole.setdefault(p.id, [])
        assert p.start == len(got) and p.length & (p.length - 1) == 0 and p.length <= 256
        got.extend(np.frombuffer(p.ids, "<u4").tolist())
        assert len(got) == p.start + p.length
    assert whole == {k: reference_ids(text) + [packing.END_ID] for k, text in enumerate(corpus())}
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert packing.pack_documents(nothing, tokenizer_file()).count() == 0


def test_token_files(spark, docs, nothing, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, tokenizer_file(), bytes_per_file=3000)
    found = token_files.with_corpus_starts(token_files.read_token_files(spark, path)).orderBy("start").collect()
    assert [r.id for r in found] == list(range(len(corpus())))
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in found] == [reference_ids(t) + [1] for t in corpus()]
    assert [r.start for r in found] == [0, *np.cumsum([r.tokens for r in found]).tolist()][:-1]
    assert {r.id for r in token_files.read_token_files(spark, path, only=[3, 11]).collect()} == {3, 11}
    token_files.write_token_files(nothing, path + "-none", tokenizer_file())
    assert token_files.read_token_files(spark, path + "-none").count() == 0


def test_token_files_of_repeated_and_missing_ids(spark, tmp_path):
    """The rows of one id are split over several files, in one order overall."""
    rows = [(None if k % 3 else 7, f"text {k}") for k in range(300)] + [(9, "last")]
    path = str(tmp_path / "tokens")
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), path, tokenizer_file(), bytes_per_file=300)
    found = token_files.with_corpus_starts(token_files.read_token_files(spark, path)).orderBy("start").collect()
    assert [r.id for r in found] == [None] * 200 + [7] * 100 + [9]
    assert [r.start for r in found] == [0, *np.cumsum([r.tokens for r in found]).tolist()][:-1]
    assert sorted(bytes(r.ids) for r in found) == sorted(np.array([*reference_ids(text), 1], "<u4").tobytes() for _, text in rows)
    assert len({r.file for r in found if r.id is None}) > 2


def test_starts_follow_the_numbers_of_files(spark):
    rows = spark.createDataFrame([(f"s/part-{n}-x.txt", 0, 5) for n in (99999, 100000, 100001)], "file string, before long, tokens long")
    assert {r.file: r.start for r in token_files.with_corpus_starts(rows).collect()} == {
        "s/part-99999-x.txt": 0, "s/part-100000-x.txt": 5, "s/part-100001-x.txt": 10
    }


def test_byte_bpe(docs, nothing):
    import tiktoken

    path = tokenizer_file(byte_bpe.RANKS)
    known = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.byte_tokenizer(path).transducer.ranks, special_tokens={})
    found = byte_bpe.encode_and_decode(docs, path).collect()
    assert {r.id: np.frombuffer(r.ids, "<u4").tolist() for r in found} == {k: known.encode_ordinary(t or "") for k, t in enumerate(corpus())}
    assert {r.id: r.decoded for r in found} == {k: t or "" for k, t in enumerate(corpus())}
    pick = random.Random(3)
    odd = ["".join(pick.choice("ab \n\t '\x1csé1.日　") for _ in range(pick.randrange(40))) for _ in range(3000)]
    assert [np.frombuffer(x, "<u4").tolist() for x in byte_bpe.byte_tokenizer(path).encode(odd)] == [known.encode_ordinary(x) for x in odd]
    assert byte_bpe.encode_and_decode(nothing, path).count() == 0


def test_url_rules(spark):
    urls = [None, "", "no scheme/es/", "http://", "HTTP://A.Example.ORG/es/x?y", "http://example.org", "http://org/", "x://example.org/en/12#z"]
    urls += ["http://shop.com/de/", "http://shop.com/fr/a", "http://com/fr/", "http://notexample.org/es/", "http://a.b/\n/?", "http://shop.com/de/"] * 9
    rows = [(k // 2, url, "clash") for k, url in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, domain string")

    def expected(url: str | None) -> tuple:
        rest = (url or "").partition("://")[2]
        cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
        fits = [(len(h + p), h + p, v) for h, p, v in url_rules.SITE_RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
        return (host, path, *max(fits, default=(0, None, "block"))[1:])

    for shares in (1024, 3):
        found = url_rules.judge_urls(pages, url_rules.rule_table(spark, url_rules.SITE_RULES), default="block", shares=shares).collect()
        assert Counter((r.id, r.host, r.path, r.rule, r.verdict) for r in found) == Counter((k, *expected(u)) for k, u, _ in rows)
    none = url_rules.judge_urls(pages, url_rules.rule_table(spark, []))
    assert none.where("rule is null and verdict = 'allow'").count() == len(urls)


def test_quality_counts_and_rules(spark, docs, nothing):
    found = {r.id: r for r in quality_rules.measure_texts(docs).collect()}
    for k, text in enumerate(corpus()):
        w = (text or "").split()
        windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        repeated = {p for i, x in enumerate(windows) if windows.count(x) > 1 for p in range(i, i + 3)}
        assert (found[k].n_words, found[k].word_chars, found[k].n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
    good = [(k, " ".join(words(k, 80))) for k in range(60)]
    poor = [(k, " ".join(f"{w} #$|" for w in words(k, 60))) for k in range(60, 120)]
    texts = spark.createDataFrame(good + poor, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k < 60)) for k in range(0, 120, 2)], "doc_id long, quality int")
    kept = {r.id for r in quality_rules.judge_quality(texts, texts, labels).where("kept").collect()}
    assert kept == set(range(60))
    assert quality_rules.judge_quality(nothing, nothing, labels).count() == 0


def test_language(spark, nothing):
    alphabets = {"aa": "abcdefg", "bb": "efghijk", "cc": "klmnéñß"}
    pick = random.Random(5)
    rows = [(k, " ".join("".join(pick.choices(alphabets[name], k=6)) for _ in range(30)), name) for k, name in enumerate(list(alphabets) * 40)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_filter(texts.where("doc_id < 90"))
    assert [r.language for r in language.predict_language(texts.where("doc_id >= 90"), model).orderBy("id").collect()] == [r[2] for r in rows[90:]]
    assert model.predict([None, "", "12 3.", "abc"])[0][:3] == [language.UNDETERMINED] * 3
    assert language.predict_language(nothing, language.learn_filter(nothing)).count() == 0


def test_more_languages_than_bits_in_a_word_and_a_rare_one(spark):
    alphabets = [chr(0x4E00 + 10 * k) + "".join(chr(0x4E00 + 10 * k + n) for n in range(1, 6)) for k in range(70)]
    pick = random.Random(6)
    rows = [(k, " ".join("".join(pick.choices(alphabets[k % 70], k=6)) for _ in range(40)), f"l{k % 70:02}") for k in range(210) if k % 70 != 69 or k < 70]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_filter(texts)
    assert {r.id: r.language for r in language.predict_language(texts, model).collect()} == {k: name for k, _, name in rows}


def test_filter_returns_all_languages_of_each_trigram():
    """Against exact sets: nothing is missed, and hardly anything is added."""
    pick = np.random.default_rng(3)
    keys = pick.integers(0, 2**63, 50_000).astype(np.uint64)
    masks = pick.integers(0, 2**63, (50_000, 2)).astype(np.uint64) & pick.integers(0, 2**63, (50_000, 2)).astype(np.uint64)
    found = language.LanguageFilter([f"l{k}" for k in range(128)], keys, masks).languages_of(keys)
    assert (found & masks == masks).all()
    assert (found != masks).any(axis=1).mean() < 0.05


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_automaton_equals_edit_distance():
    pick = random.Random(4)
    terms = {"".join(pick.choices("abc", k=pick.randrange(2, 9))) for _ in range(25)}
    lexicon = toxicity.Lexicon(terms)
    for _ in range(1500):
        word = "".join(pick.choices("abc", k=pick.randrange(1, 10)))
        near = any(len(term) >= toxicity.EDITED_LETTERS and edit_distance(word, term) == 1 for term in terms)
        assert lexicon.match(word) == (1 if word in terms else 2 if near else 0), word


def test_lexicon_finds_terms_one_edit_away():
    lexicon = toxicity.Lexicon(["villain", "rat"], stems=["nast"], clean=["villains"])
    terms = {"villain": 1, "vilain": 2, "vxllain": 2, "villlain": 2, "vilan": 0, "villains": 0, "rat": 1, "rot": 0, "nasty": 1, "nas": 0, "": 0}
    assert {word: lexicon.match(word) for word in terms} == terms


def test_words_with_a_stem_are_found_misspelled():
    learned = [("scoundrel", False, 10), ("scoundrels", False, 9), ("scound", True, 19), ("villain", False, 5)]
    lexicon = toxicity.Lexicon(*toxicity.choose_terms(learned))
    # Misspelled on purpose for this test.
    terms = {"scoundrel": 1, "scoundrelly": 1, "scuondrel": 0, "scaundrel": 2, "scondrels": 2, "villain": 1}
    assert {word: lexicon.match(word) for word in terms} == terms


def test_toxicity(spark, nothing):
    """The lexicon is learned; quoted terms do not count as abuse."""
    rows = [(k, " ".join(words(k, 30) + (["you", "villain", "and", "scoundrel"] if k % 3 == 0 else [])), int(k % 3 == 0)) for k in range(150)]
    texts = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    model = toxicity.learn_toxicity(texts, spark.createDataFrame([(k, t) for k, _, t in rows], "doc_id long, toxic int"))
    new = [(0, "calm words only"), (1, "what a villian, a vilain and scoundrel"), (2, 'they wrote "villain" once'), (3, None)]
    scores = [r.score for r in toxicity.score_toxicity(spark.createDataFrame(new, "doc_id long, text string"), model).orderBy("id").collect()]
    assert scores[1] > 0.5 > max(scores[0], scores[2], scores[3])
    empty = toxicity.learn_toxicity(nothing, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(nothing, empty).count() == 0


def test_near_copies_of_the_pipeline(spark):
    """Documents go from four fifths of common shingles on."""
    import corpus_pipeline

    base = words(7, 204)
    # Of 200 shingles each, 180 and 170 are shared: 0.82 and 0.74 of all.
    texts = [base, base[:184] + words(8, 20), words(9, 30) + base[:174]]
    docs = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [0, 2]


def test_texts_that_share_an_id_stay_apart(spark):
    """A copy goes, but not another text with its id."""
    import corpus_pipeline

    text, near, other = words(7, 204), edited(words(7, 204), 1, 1), words(9, 50)
    for stage, copy in ((corpus_pipeline.drop_copies, text), (corpus_pipeline.drop_near_copies, near)):
        rows = [(1, " ".join(text)), (2, " ".join(copy)), (2, " ".join(other)), (None, " ".join(copy))]
        kept = stage(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
        assert Counter(map(tuple, kept)) == Counter([rows[0], *rows[2:]])


@pytest.mark.parametrize("least, rows", [(0.85, 5), (0.8, 5), (0.6, 3)])
def test_bands_miss_hardly_a_pair(least, rows):
    assert (1 - least**rows) ** similarity.bands_for(least, rows) < 1e-6


def test_pipeline_stages(spark, docs, nothing, tmp_path):
    import corpus_pipeline

    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    for rows in (nothing, docs, docs.unionByName(docs)):
        found = rows
        for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
            found = stage(spark, found, str(tmp_path))
            assert number == len(corpus_pipeline.STAGES) - 1 or found.columns == rows.columns
            if number == 2:
                texts = [r.text for r in found.collect()]
                assert len({hashlib.sha256("".join(t.split()).encode()).digest() for t in texts}) == len(texts)
                assert bool(texts) == (rows is not nothing)
        assert (found.count() > 0) == (rows is not nothing)


def test_comparing_texts_frees_the_words_of_earlier_token_work():
    word_tokenizer(tokenizer_file()).encode([b"some words"])
    texts = pa.RecordBatch.from_pydict({"id": [1], "text": ["some words"]})
    assert len(list(near_dedup._signatures(5)(iter([texts])))) == 1
    assert word_tokenizer.cache_info().currsize == 0
