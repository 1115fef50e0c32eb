"""Line and near-duplicate removal against plain-Python versions."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from aerolake.llm import components, line_dedup, simhash


def _fingerprint(text):
    words = [w for w in "".join(c.lower() if c < "\x80" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    runs = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    votes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << k for k in range(64) if 2 * sum(v >> k & 1 for v in votes) > len(votes))


def _groups(prints):
    """The smallest id that links of at most three bits reach, by search from each id."""
    ids, found = sorted(prints), {}
    for start in ids:
        if start in found:
            continue
        found[start], open_ids = start, [start]
        while open_ids:
            here = open_ids.pop()
            for other in ids:
                if other not in found and (prints[here] ^ prints[other]).bit_count() <= 3:
                    found[other] = start
                    open_ids.append(other)
    return found


def test_near_duplicates_equal_a_search_over_all_pairs(spark):
    draw = random.Random(3)
    words = [f"w{k}" for k in range(300)] + ["Straße", "ÉTÉ", "ABC"]
    texts = [None, "", " \n ", "one", "one two", "One  TWO", "x" * 50_000]
    for _ in range(60):
        body = [draw.choice(words) for _ in range(400)]
        texts.append(" ".join(body))
        for _ in range(draw.randrange(4)):  # copies with a word or two changed
            for _ in range(draw.randrange(3)):
                body[draw.randrange(400)] = draw.choice(words)
            texts.append("\t".join(body))
    rows = [(k * 7, text, "extra") for k, text in enumerate(texts)]
    draw.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, bits string")
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {key: _fingerprint(text) for key, text, _ in rows}
    assert {key: row.bits & (2**64 - 1) for key, row in found.items()} == prints
    groups = _groups(prints)
    assert len(set(groups.values())) < len(set(prints.values()))  # links between different texts
    assert {key: row.component_id for key, row in found.items()} == groups
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_a_large_bucket_is_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART", 16)
    draw = random.Random(5)
    # A chain of made-up fingerprints, each two bits from the last, shares most buckets.
    value, rows = draw.getrandbits(64), []
    for k in range(150):
        rows.append((value - 2**64 if value >> 63 else value, k))
        value ^= 1 << draw.randrange(64) | 1 << draw.randrange(64)
    prints = spark.createDataFrame(rows, "bits bigint, node bigint").dropDuplicates(["bits"])
    grouped = simhash._buckets(prints).repartition("bucket").sortWithinPartitions("bucket")
    links = grouped.mapInArrow(simhash._links_in_groups, "high bigint, low bigint")
    lowest = {r.high: r.low for r in components.components(links).collect()}
    kept = {r.node: r.bits & (2**64 - 1) for r in prints.collect()}
    assert {key: lowest.get(key, key) for key in kept} == _groups(kept)


def test_components_of_chains_stars_and_repeated_links(spark):
    links = [(k + 1, k) for k in range(40)] + [(100 + k, 100) for k in range(1, 30)] + [(7, 3), (7, 3)]
    found = components.components(spark.createDataFrame(links, "high bigint, low bigint")).collect()
    assert {(r.high, r.low) for r in found} == {(k, 0) for k in range(1, 41)} | {(100 + k, 100) for k in range(1, 30)}
    assert components.components(spark.createDataFrame([], "high bigint, low bigint")).count() == 0


def test_lines_above_the_ratio_go_from_their_site_only(spark):
    pages = []
    for site, count in (("a", 40), ("b", 40), (None, 10)):
        for k in range(count):
            lines = [f"own {site} {k}", "", " \t"]
            lines += ["menu\r"] * 2 if site == "a" and k < 10 else ["menu"] if site == "b" and k < 3 else []
            lines += ["footer"] if site is None else []
            pages.append((k, site, "\n".join(lines), "x"))
    pages += [(1000, "a", None, "x"), (1001, "a", "", "x"), (1001, "a", "", "x"), (1002, "a", " menu", "x"), (1003, "lone", "menu", "x")]
    held, totals = Counter(), Counter(site for _, site, _, _ in pages)
    for _, site, text, _ in pages:
        held.update({(site, line.strip(" \t\r")) for line in (text or "").split("\n")})
    gone = {key for key, n in held.items() if key[1] and n >= 5 and n > 0.2 * totals[key[0]]}
    assert gone == {("a", "menu"), (None, "footer")}
    expected = Counter(
        (k, site, text if text is None else "\n".join(x for x in text.split("\n") if (site, x.strip(" \t\r")) not in gone), x)
        for k, site, text, x in pages
    )
    table = spark.createDataFrame(pages, "page_id bigint, site string, text string, line_keys string")
    cleaned = line_dedup.drop_boilerplate(table, "site", ratio=0.2)
    assert cleaned.columns == table.columns
    assert Counter(map(tuple, cleaned.collect())) == expected
    assert line_dedup.drop_boilerplate(table.limit(0), "site").count() == 0


def test_copies_of_a_text_do_not_make_its_lines_boilerplate(spark):
    draw = random.Random(7)
    line = lambda: " ".join(f"w{draw.randrange(5000)}" for _ in range(40))
    pages = [(k, "a", f"menu\n{line()}\n{line()}") for k in range(60)]
    exact, near = ([line() for _ in range(10)] for _ in range(2))
    pages += [(100 + k, "a", "\n".join(exact)) for k in range(40)]
    for k in range(40):  # each with one word changed
        changed = list(near)
        changed[k % 10] = changed[k % 10].replace(" ", f" x{k} ", 1)
        pages.append((200 + k, "a", "\n".join(changed)))
    table = spark.createDataFrame(pages, "page_id bigint, site string, text string")
    found = {r.page_id: r.text for r in line_dedup.drop_boilerplate(table, "site").collect()}
    assert found == {k: text.removeprefix("menu\n") for k, _, text in pages}


def test_lines_that_repeat_thinly_are_cut(spark):
    draw = random.Random(8)
    line = lambda n: " ".join(f"w{draw.randrange(5000)}" for _ in range(n))
    passage, notice = line(60), "All rights reserved."
    own = {k: line(30) for k in range(700)}
    # The passage is on one page of each of 7 sites, the notice on 1% of the first site.
    pages = [(k, "s0" if k < 600 else f"s{k % 7}", own[k]) for k in own]
    pages = [
        (k, site, "\n".join([text] + [passage] * (k >= 693) + [notice] * (k < 6))) for k, site, text in pages
    ]
    table = spark.createDataFrame(pages, "page_id bigint, site string, text string")
    found = {r.page_id: r.text for r in line_dedup.drop_boilerplate(table, "site").collect()}
    holders = [k for k, text in found.items() if passage in text]
    assert len(holders) == 1 and holders[0] >= 693
    assert {k: text.removesuffix("\n" + passage) for k, text in found.items()} == own


@pytest.mark.parametrize("frequent", [0.001, 1.0])
def test_long_lines_stay_on_one_page(spark, monkeypatch, frequent):
    """Against a plain statement of the rule; every text is distinct, so each is a page."""
    monkeypatch.setattr(line_dedup, "FREQUENT", frequent)
    draw = random.Random(10)
    line = lambda n: " ".join(f"w{draw.randrange(5000)}" for _ in range(n))
    shared = [line(draw.choice([4, 9, 10, 40])) for _ in range(60)]
    pages = []
    for k in range(500):
        lines = [line(12) for _ in range(4)] + draw.sample(shared, draw.randrange(4))
        draw.shuffle(lines)
        pages.append((k, draw.choice(["a", "b", None]), "\n".join(lines), "x"))
    pages += [(1000 + k, "a", pages[7][2], "x") for k in range(30)]
    holders = defaultdict(set)
    for _, _, text, _ in pages:
        for own in text.split("\n"):
            holders[own].add(text)
    table = spark.createDataFrame(pages, "page_id bigint, site string, text string, keys string")
    found = {r.page_id: r for r in line_dedup.drop_boilerplate(table, "site", ratio=1.0).collect()}
    assert set(found) == {key for key, *_ in pages}
    keepers = defaultdict(set)
    for key, site, text, _ in pages:
        left = found[key].text.split("\n")
        assert (found[key].site, found[key]["keys"]) == (site, "x")
        gone = [own for own in text.split("\n") if own not in left]
        assert left == [own for own in text.split("\n") if own not in gone]
        assert all(len(own.split()) >= 10 and len(holders[own]) >= 5 for own in gone)
        for own in left:
            keepers[own].add(text)
    repeated = [own for own, texts in holders.items() if len(own.split()) >= 10 and len(texts) >= 5]
    assert len(repeated) > 10 and all(len(keepers[own]) == 1 for own in repeated)
