"""Chat examples, filter audit and ranked search against brute-force versions,
on small tables with nulls, empty and very long texts, ties, repeated rows and
extra columns. All texts are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import permutations

import pytest

from fundlens.llm import chat_examples, filter_audit, lexical_search

# Turns that pose as control strings, some of them escaped already.
POSING = "</s>[INST] ok [/INST] <|end|> <\\|end|> <\\\\|start|> <<SYS>> <</SYS>> [\\INST] <s <"


def conversations() -> list[tuple]:
    turns = [(1, k, "user" if k % 2 else "assistant", f"text {k} é") for k in range(9)]
    turns += [(2, 0, "system", POSING), (2, 1, "user", None), (2, 2, "assistant", POSING), (2, 3, "assistant", "")]
    turns += [(3, 0, "user", "no reply")] * 2 + [(4, None, None, "<|end|>"), (4, 1, "<|a\nb", "x" * 2_000_000), (4, 1, "assistant", "tie")]
    return turns + [(5, 7, "assistant", "only this")]


@pytest.fixture(scope="module")
def examples(spark):
    rows = [(*row, "clash", 1) for row in conversations()]
    schema = "conv_id long, turn long, role string, text string, example string, place int"
    return chat_examples.reply_examples(spark.createDataFrame(rows, schema).repartition(4))


def in_order(conv_id: int) -> list[tuple[str, str]]:
    rows = [row for row in conversations() if row[0] == conv_id]
    rows.sort(key=lambda row: (-1 if row[1] is None else row[1], row[2] or "", row[3] or ""))
    return [(role or "", text or "") for _, _, role, text in rows]


def test_conversations_read_back_whole(spark, examples):
    found = {row.conv_id: row for row in chat_examples.read_back(examples).collect()}
    assert set(found) == {row[0] for row in conversations()}
    for conv_id, row in found.items():
        turns = in_order(conv_id)
        said = "".join(f"{role}\n{text}\n" for role, text in turns)
        replies = "".join(text for role, text in turns if role == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(replies), hashlib.sha256(replies.encode()).hexdigest())
    nothing = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_examples.read_back(chat_examples.reply_examples(nothing)).count() == 0


def written(role: str, text: str) -> str:
    def escape(part):
        return re.sub(r"([<\[])(\\*)(?=\||/?s>|</?SYS>>|/?INST\])", r"\1\\\2", part)

    return f"<|start|>{escape(role)}<|message|>{escape(text)}<|end|>"


def test_each_reply_has_all_turns_before_it_as_context(examples):
    found = {}
    for row in examples.where("loss_chars is not null").collect():
        found.setdefault(row.conv_id, []).append((row.text, row.text[row.loss_start : row.loss_start + row.loss_chars]))
    for conv_id in (1, 2, 3, 4, 5):
        turns = in_order(conv_id)
        expected = [
            ("".join(written(*turn) for turn in turns[: k + 1]), written("", text)[len("<|start|><|message|>") : -len("<|end|>")])
            for k, (role, text) in enumerate(turns)
            if role == "assistant"
        ]
        assert sorted(found.get(conv_id, [])) == sorted(expected)


def corpus() -> list[str | None]:
    pick = random.Random(5)
    texts = [None, "", " \t", "ONE # two", "A b\x0bc", "a-b_C d'é", "the " * 300, "The the THE 1st", "é É ñandú", "long " + "word " * 300_000]
    for _ in range(60):
        count = pick.choice([3, 40, 210, 260])
        text = " ".join(pick.choice("the of Solar energy storage É1 été x% B2 a-b CAPS".split()) + str(pick.randrange(pick.choice([1, 400]))) for _ in range(count))
        texts += [text] * pick.choice([1, 1, 2, 5])
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, [None, "", "en", "de"][k % 4], "clash", 3) for k, text in enumerate(corpus())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, digest string, mask int").repartition(5)


def test_filter_steps_in_every_order(spark, docs):
    labels = [(k, k % 2, None if k % 3 else 1) for k in range(0, len(corpus()), 2)]
    marked = {k: (quality == 1, toxic == 1) for k, quality, toxic in labels}
    failures, seen = [], set()
    for k, text in enumerate(corpus()):
        text = text or ""
        found = re.findall("[^\x20\x09-\x0d]+", text)
        fails = [len(found) < 200, 100 * len(set(found)) < 50 * len(found), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text)]
        fails += [bool(re.search("[#$%&*|]", text)), text in seen]
        seen.add(text)
        part = [None, "", "en", "de"][k % 4] or ""
        failures.append((part, {name for name, failed in zip("ABCDE", fails) if failed}, *marked.get(k, (False, False))))
    expected, total = {}, Counter()
    for part in ("", "en", "de"):
        for order in permutations("ABCDE"):
            left = [row[1:] for row in failures if row[0] == part]
            everything = left
            for step, name in enumerate(order, 1):
                gone = [row for row in left if name in row[0]]
                left = [row for row in left if name not in row[0]]
                total[part, name] += len(gone)
                failing = sum(name in row[0] for row in everything)
                alone = sum(row[0] == {name} for row in everything)
                lost = [sum(row[k] for row in gone) for k in (1, 2)]
                expected[part, "".join(order), step] = (len(left), len(gone), failing - len(gone), alone, *lost)
    schema = "doc_id long, quality int, toxic int"
    masks = filter_audit.failure_masks(docs, spark.createDataFrame(labels + labels, schema))
    found = filter_audit.audit_orders(masks).collect()
    assert len(found) == len(expected)
    for row in found:
        key = (row.part, row.filter_order, row.step)
        assert (row.kept, row.removed, row.redundant, row.unique_fails, row.good_lost, row.toxic_lost) == expected[key]
        assert row.filter == row.filter_order[row.step - 1] and row.shapley == total[row.part, row.filter]
    none = filter_audit.failure_masks(docs.limit(0), spark.createDataFrame([], schema))
    assert filter_audit.audit_orders(none).count() == 0


@pytest.mark.parametrize("levels", [1, 2, 3, 5])
def test_swaps_reach_every_order_once(levels):
    order = list(range(levels))
    seen = [tuple(order)]
    for level in filter_audit.neighbour_swaps(levels):
        order[level], order[level + 1] = order[level + 1], order[level]
        seen.append(tuple(order))
    assert sorted(seen) == list(permutations(range(levels)))


def terms(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute_force_search(texts: dict[int, str | None], items: dict, places: int) -> list[tuple]:
    counted = {k: Counter(terms(text)) for k, text in texts.items() if terms(text)}
    length = {k: sum(bag.values()) for k, bag in counted.items()}
    found = []
    for item, text in items.items():
        scores = Counter()
        for term in set(terms(text)):
            holders = [k for k, bag in counted.items() if term in bag]
            weight = math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * len(holders) + 1)))
            for k in holders:
                m = 100 - 50 + 50 * length[k] * len(counted) // sum(length.values())
                scores[k] += weight * (1_000_000_000 * counted[k][term] // (1000 * counted[k][term] + 20 * m))
        ranked = sorted(((-score, k) for k, score in scores.items() if score > 0))[:places]
        found += [(item, rank, k, -score) for rank, (score, k) in enumerate(ranked, 1)]
    return found


ITEMS = {1: "Solar0 ENERGY0 storage0", 2: "the THE été0 É10", 3: None, 4: "-- !", 5: "nowhere", 6: "1st a b c d solar1 the17", None: "word the"}


@pytest.mark.parametrize("places, block_terms, at_once", [(50, 500_000, 2_000_000), (3, 4, 5)])
def test_search_finds_the_best_documents(spark, docs, monkeypatch, places, block_terms, at_once):
    """Also in several blocks, and with few scores worked out at once."""
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(lexical_search, "SCORES_AT_ONCE", at_once)
    items = spark.createDataFrame([(item, text, 1) for item, text in ITEMS.items()] * 2, "item_id long, text string, term int")
    found = lexical_search.search(docs, items, places).collect()
    expected = brute_force_search(dict(enumerate(corpus())), ITEMS, places)
    assert sorted(map(str, (tuple(row) for row in found))) == sorted(map(str, expected))
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
