import random

import numpy as np
from tokenizers import Tokenizer

from scorewright.llm.ordered_packing import best_cuts, cut_places, pack_in_order
from scorewright.llm.tokens import tokenizer_json
from tests.llm.samples import documents, odd_documents, odd_texts, prose


def padding(length, capacity):
    return 0 if length & (length - 1) == 0 else capacity - length


def cost(cuts, price, capacity):
    return sum(padding(b - a, capacity) + price[b] for a, b in zip(cuts, cuts[1:]))


def cheapest(places, price, capacity):
    """Least cost over all earlier places within reach, without a queue."""
    least = {0: 0}
    for at in places[1:]:
        least[at] = price[at] + min(least[b] + padding(at - b, capacity) for b in places if at - capacity <= b < at)
    return least[places[-1]]


def test_cuts_cost_as_little_as_any():
    pick = random.Random(5)
    for _ in range(300):
        capacity = pick.choice((8, 10, 64))
        places = [0]
        for _ in range(pick.randint(1, 60)):
            places.append(places[-1] + pick.randint(1, capacity))
        price = {p: pick.choice((0, 3, 9)) for p in places}
        cuts = best_cuts(np.array(places), np.array([price[p] for p in places]), capacity).tolist()
        assert cuts[0] == 0 and cuts[-1] == places[-1] and set(cuts) <= set(places)
        assert all(0 < b - a <= capacity for a, b in zip(cuts, cuts[1:]))
        assert cost(cuts, price, capacity) == cheapest(places, price, capacity)


def test_places_are_never_further_apart_than_a_window():
    pick = np.random.default_rng(2)
    for capacity in (16, 100, 4096):
        ends = np.cumsum(pick.integers(1, 9000, 12))
        places, costs = cut_places(ends, np.unique(pick.integers(1, ends[-1], 20)), capacity)
        assert places[0] == 0 and places[-1] == ends[-1] and 0 < np.diff(places).min() and np.diff(places).max() <= capacity
        assert (costs[np.isin(places, ends)] == costs.min()).all()


def sequences(rows):
    held = {}
    for r in rows:
        held.setdefault(r.sequence_id, []).append(r)
    return [sorted(pieces, key=lambda r: r.offset) for pieces in held.values()]


def check(rows, texts, capacity):
    """All ids lie in exactly one piece, and sequences have no gaps."""
    encoder = Tokenizer.from_str(tokenizer_json(name="word_bpe_49k.json"))
    found = {}
    for pieces in sequences(rows):
        ends = [p.offset + p.length for p in pieces]
        assert [p.offset for p in pieces] == [0, *ends[:-1]] and ends[-1] <= capacity
    for r in sorted(rows, key=lambda r: r.start):
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert len(ids) == r.length > 0 and r.start == len(found.setdefault(r.doc_id, []))
        found[r.doc_id] += ids
    assert found == {i: [*encoder.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}


def test_every_id_is_packed_once_with_little_padding(spark):
    texts = odd_texts() + [prose(i, 30 + i).replace(" ba", ". ba") for i in range(300)]
    table = documents(spark, texts).coalesce(2)
    for capacity, share in ((4096, 0.01), (200, 0.06)):
        rows = pack_in_order(table, tokenizer_json(name="word_bpe_49k.json"), capacity=capacity).collect()
        check(rows, texts, capacity)
        lengths = [p[-1].offset + p[-1].length for p in sequences(rows)]
        assert sum(padding(n, capacity) for n in lengths) < share * sum(lengths)


def test_odd_rows_and_an_empty_table(spark):
    docs = odd_documents(spark)
    packed = pack_in_order(docs, tokenizer_json(name="word_bpe_49k.json"))
    assert packed.where("start = 0").count() == docs.count()
    assert pack_in_order(docs.limit(0), tokenizer_json(name="word_bpe_49k.json")).count() == 0
