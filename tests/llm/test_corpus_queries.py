"""Every column of the corpus jobs against plain Python, on a small folder with
a text above 1 MB, null and repeated ids, copies, near copies and shared
passages. All texts are made up for the tests."""

import hashlib
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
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
from fundlens.llm.tokens import tokenizer_file

SPACE = re.compile(r"[ \t-\r]+")


def sentence(seed: int, count: int, letters: str = "abcdefgh") -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices(letters, k=pick.randrange(4, 9))) for _ in range(count)]


def documents() -> list[tuple[int | None, str | None, str]]:
    """(id, text, lang); those whose text names a villain are toxic."""
    base, passage = sentence(1, 150), sentence(2, 50)
    texts = [None, "", " \n\t", "one Two", "one\nTwo ", "# 12 $|", "same line\nsame line\n\n\nsame line\n" * 4]
    texts += [" ".join(base), "  ".join(base), " ".join(base[:140] + ["other"] + base[141:]), " ".join(sentence(3, 80) + base[:75])]
    texts += [" ".join(sentence(10 + k, 40) + passage + sentence(20 + k, 30)) for k in range(3)]
    texts.append(" ".join(sentence(4, 170_000)) + "\n" + " ".join(passage))
    texts += [" ".join(sentence(100 + k, 30) + ["you", "villain"] * (k % 3 == 0)) for k in range(90)]
    rows = [(k, text, "aa") for k, text in enumerate(texts)]
    rows += [(1000 + k, " ".join(sentence(300 + k, 60, "αβγδεζηθ")), "gr") for k in range(30)]
    return [*rows, (None, " ".join(sentence(5, 70)), "aa"), (3, " ".join(sentence(6, 90)), "aa")]


ROWS = documents()
WORDS = [SPACE.sub(" ", text or "").strip(" ").split(" ") if SPACE.sub("", text or "") else [] for _, text, _ in ROWS]


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def fold(doc_id: int | None, folds: int) -> int | None:
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % folds


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(ROWS, "doc_id long, text string, lang string").repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(doc_id, None, int("villain" in (text or ""))) for doc_id, text, _ in ROWS if doc_id != 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def found(rows, *columns: str) -> Counter:
    return Counter(map(tuple, rows.select(*columns).collect()))


def test_copies(spark, folder):
    groups = {}
    for doc_id, text, _ in ROWS:
        groups.setdefault(SPACE.sub("", text or ""), []).append((-len(text or ""), doc_id is None, doc_id))
    expected = Counter()
    for doc_id, text, _ in ROWS:
        same = groups[SPACE.sub("", text or "")]
        keep = min(same)[2]
        expected[doc_id, keep, len(same), doc_id == keep, sha256(SPACE.sub("", text or ""))] += 1
    assert found(exact_dedup.mark_document_copies(spark, folder), "doc_id", "keep_id", "group_size", "kept", "text_sha256") == expected


def test_near_copies(spark, folder):
    sets = []
    for words in WORDS:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in words]
        sets.append({tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    label = [doc_id for doc_id, _, _ in ROWS]
    for a, b in combinations(range(len(ROWS)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    # The repeated id is one node: its other text belongs to the same group.
    label[-1] = label[3]
    expected = Counter((row[0], len(s), x, row[0] == x) for row, s, x in zip(ROWS, sets, label))
    assert found(near_dedup.group_near_copies(spark, folder), "doc_id", "n_shingles", "component_id", "kept") == expected


def test_repeated_passages(spark, folder):
    seen = Counter(tuple(words[k : k + 35]) for words in WORDS for k in range(len(words) - 34))
    expected = Counter()
    for (doc_id, _, _), words in zip(ROWS, WORDS):
        gone = {p for k in range(len(words) - 34) if seen[tuple(words[k : k + 35])] > 1 for p in range(k, k + 35)}
        left = " ".join(word for k, word in enumerate(words) if k not in gone)
        expected[doc_id, len(words), len(gone), sha256(left)] += 1
    assert sum(row[2] > 0 for row in expected) >= 8
    assert found(substring_dedup.remove_corpus_repeats(spark, folder), "doc_id", "n_words", "n_removed", "kept_sha256") == expected


@pytest.fixture(scope="module")
def word_ids() -> list[list[int]]:
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(tokenizer_file())
    return [known.encode(text or "", add_special_tokens=False).ids for _, text, _ in ROWS]


def test_packed_pieces(spark, folder, word_ids):
    whole = {(row[0], len(ids) + 1): [*ids, 2] for row, ids in zip(ROWS, word_ids)}
    assert len(whole) == len(ROWS)
    pieces = packing.pack_corpus(spark, folder).orderBy("doc_id", "doc_tokens", "start").collect()
    covered, sequences = Counter(), {}
    for p in pieces:
        ids = whole[p.doc_id, p.doc_tokens][p.start : p.start + p.length]
        assert p.start == covered[p.doc_id, p.doc_tokens] and len(ids) == p.length
        assert p.ids_crc32 == zlib.crc32(packed(ids))
        covered[p.doc_id, p.doc_tokens] += p.length
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert covered == {key: len(ids) for key, ids in whole.items()}
    for held in sequences.values():
        ends = np.cumsum([length for _, length in sorted(held)]).tolist()
        assert [offset for offset, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 4096


def test_token_files(spark, folder, word_ids):
    rows = token_files.write_and_read_corpus(spark, folder).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted((row[0] for row in ROWS), key=lambda x: (x is not None, x))
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows]).tolist()[:-1]]
    expected = Counter((row[0], len(ids) + 1, zlib.crc32(packed([*ids, 1]))) for row, ids in zip(ROWS, word_ids))
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows) == expected


def test_byte_tokens(spark, folder):
    import tiktoken

    ranks = byte_bpe.byte_tokenizer(tokenizer_file(byte_bpe.RANKS)).transducer.ranks
    known = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = Counter()
    for doc_id, text, _ in ROWS:
        ids = known.encode_ordinary(text or "")
        expected[doc_id, len(ids), sha256(packed(ids)), sha256(text or "")] += 1
    assert found(byte_bpe.round_trip_corpus(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_quality(spark, folder):
    """No document has a quality label, so the base rules decide alone."""
    expected = Counter()
    for (doc_id, text, _), words in zip(ROWS, WORDS):
        runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        times = Counter(runs)
        repeated = len({p for k, run in enumerate(runs) if times[run] > 1 for p in range(k, k + 3)})
        lines = Counter(line for line in (text or "").split("\n") if SPACE.sub("", line))
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        expected[doc_id, len(words), sum(map(len, words)), symbols, lines.total() - len(lines), repeated, failed, not failed] += 1
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    assert found(quality_rules.judge_corpus_quality(spark, folder), "doc_id", *columns) == expected


def test_languages(spark, folder):
    rows = language.predict_corpus_languages(spark, folder).collect()
    assert Counter((r.doc_id, r.held_out) for r in rows) == Counter((row[0], fold(row[0], 4) == 2) for row in ROWS)
    assert all(0 <= r.score <= 1 for r in rows)
    clear = Counter((row[0], row[2]) for row, words in zip(ROWS, WORDS) if len(words) > 20)
    unclear = Counter((row[0], "und") for row in ROWS if not re.search(r"[^\W\d_]", row[1] or ""))
    predicted = Counter((r.doc_id, r.lang_pred) for r in rows)
    assert predicted & (clear + unclear) == clear + unclear


def test_toxicity(spark, folder):
    rows = toxicity.score_corpus_toxicity(spark, folder).collect()
    assert Counter((r.doc_id, r.held_out) for r in rows) == Counter((row[0], fold(row[0], 5) == 0) for row in ROWS)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert Counter((r.doc_id, r.predicted) for r in rows) == Counter((row[0], int("villain" in (row[1] or ""))) for row in ROWS)


def test_pages(spark, tmp_path):
    expected = {
        "http://a.example.org/es/x": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "HTTP://Example.ORG/en/12?q": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://shop.com/de/#x": ("shop.com", "/de/", "com/de/", "block"),
        "http://shop.com/fr/a": ("shop.com", "/fr/a", "com/fr/", "allow"),
        "http://shop.org": ("shop.org", "", None, "allow"),
        "shop.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = list(enumerate(expected))
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(str(tmp_path / "pages.parquet"))
    rows = found(url_rules.judge_pages(spark, str(tmp_path)), "page_id", "host", "path", "rule", "verdict")
    assert rows == Counter((k, *expected[url]) for k, url in pages)
