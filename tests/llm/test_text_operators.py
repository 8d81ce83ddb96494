"""The text operators against brute force, exact round trips and held-out labels, odd rows included."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rostersync.llm import (chat, decontamination, html, jobs, lines, pieces, quality, sharding, sketches, toxicity, vectors)
from rostersync.llm.components import connected_components

WORDS = ["amber", "birch", "cedar", "delta", "ember", "fjord", "grove", "heath", "islet", "jetty", "knoll", "larch", "marsh"]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "er"]) for _ in range(n))


def groups(pairs, ids):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)] + [(7, 7), (None, 3)]
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}


# ---- chat formatting

def test_conversations_come_back_as_they_were(spark):
    # Made-up turns that try to look like turn marks.
    rows = [(1, 0, "user", "a ### b </turn>\n\\"), (1, 1, "assistant", "\\### x: </turn>\n### assistant: y"), (1, 2, "assistant", None),
            (2, 1, None, ""), (2, 1, "us:er\n", "é😀"), (None, 0, "assistant", "ok")]
    out = chat.format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()
    got = {r["conv_id"]: (chat.read_turns(r["formatted"]), [chat.unescape(r["formatted"][s["start"]:s["end"]]) for s in r["loss_spans"]])
           for r in out}
    assert got[1] == ([("user", rows[0][3]), ("assistant", ""), ("assistant", rows[1][3])][:1]
                      + [("assistant", rows[1][3]), ("assistant", "")], [rows[1][3], ""])
    assert got[2][0] == [("", ""), ("us:er\n", "é😀")]
    assert got[None] == ([("assistant", "ok")], ["ok"])


def test_templates_fold_constants_and_refuse_the_rest():
    render = chat.compile_template("{% if 'a' + 'b' == 'ab' %}{{ x.y | upper }}{% else %}no{% endif %}{{ 'q' | upper }}")
    assert render({"x": {"y": "z"}}) == ("ZQ", [])
    assert chat._settled(chat._parse("{% if 1 == 2 %}a{% endif %}b{{ 'c' }}")) == [("text", "bc")]
    for bad in ("{% for x %}", "{{ x.__class__() }}", "{% if x %}", "{{ x | open }}", "{{ 1 ; 2 }}", "{% endif %}"):
        with pytest.raises(chat.TemplateError):
            chat.compile_template(bad)


# ---- repeated lines

def test_later_passages_go_and_first_ones_stay(documents):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\n\nc\nd\ny"), (3, "a\nb"), (4, None), (5, ""), (6, "r\nr\nr\nr\nr"), (6, "r\nr\nr\nr\nr"),
            (None, "b\nc\nd")]
    got = sorted(((r["doc_id"] or 0, r["text"], r["removed_lines"]) for r in lines.remove_repeated_lines(documents(rows)).collect()),
                 key=str)
    # The row without an id sorts first, so b, c, d stay there.
    assert got == sorted([(0, "b\nc\nd", 0), (1, "a", 3), (2, "x\n\ny", 4), (3, "a\nb", 0), (4, None, 0), (5, "", 0),
                          (6, "r\nr\nr", 2), (6, "r\nr\nr", 2)], key=str)
    assert lines.remove_repeated_lines(documents([])).count() == 0


def test_passages_on_one_or_two_lines_go(documents):
    rng = random.Random(10)
    first, second, third, long = (prose(rng, n) + "." for n in (12, 14, 13, 60))
    passage = f"{first} {second} {third}"
    rows = [(1, f"One start. {passage} One end."), (2, f"Two\nA start. {passage} An end.\nlines"), (3, f"{passage} Left."), (4, f"x\n{long}\ny"),
            (5, f"z\n{long}\nw"), (6, "a short text"), (7, "a short text"), (8, "two\nlines"), (9, "two\nlines\n")]
    got = {r["doc_id"]: (r["text"], r["removed_lines"]) for r in lines.remove_repeated_lines(documents(rows)).collect()}
    assert got == {**{i: (t, 0) for i, t in rows}, 2: ("Two\nA start. An end.\nlines", 1), 3: ("Left.", 1), 5: ("z\nw", 1), 7: ("", 1), 9: ("", 2)}


def test_passages_are_shuffled_once(documents):
    left = lines.remove_repeated_lines(documents([(1, "a\nb\nc"), (2, "a\nb\nc")]))
    plan = left._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Exchange hashpartitioning\(_hash", plan)) == 1


# ---- near duplicates

def test_vectors_link_as_brute_force_says(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 20))
    data = [(i, (centres[i % 30] + rng.normal(size=20) * 0.04 * (i % 5)).tolist(), i % 2) for i in range(600)]
    odd = [(900, None, 1), (901, [0.0] * 20, 1), (902, [1.0, None], 1), (903, [float("nan")] * 20, 1), (904, data[0][1], None), (None, data[0][1], 0)]
    got = {r["vec_id"]: r for r in vectors.link_vectors(spark.createDataFrame(data + odd, "vec_id bigint, embedding array<double>, label int")).collect()}
    x = np.array([d[1] for d in data])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = (x @ x.T >= 0.98) & (np.arange(600)[:, None] % 2 == np.arange(600) % 2)
    pairs = [(int(i), int(j)) for i, j in zip(*np.nonzero(np.triu(near, 1)))]
    want = groups(pairs, range(600))
    assert len(pairs) > 1000
    assert all(got[i]["n_links"] == near[i].sum() - 1 and got[i]["component_id"] == want[i] for i in range(600))
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i for i in (900, 901, 902, 903, 904))


def test_texts_link_as_brute_force_says(documents):
    rng = random.Random(4)
    rows = []
    for i in range(240):
        words = prose(random.Random(i // 8), 80).split()
        for _ in range(i % 8):
            words[rng.randrange(80)] = "w" + str(rng.randrange(10**6))
        rows.append((i, " ".join(words)))
    rows += [(500, None), (501, " \n"), (502, "one two"), (503, "ONE\ttwo"), (504, ""), (None, "one two")]
    got = {r["doc_id"]: r for r in sketches.link_texts(documents(rows), shingle=3, percent=70).collect()}
    sets = {i: {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if (w := (t or "").lower().split()) else set() for i, t in rows if i is not None}
    pairs = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 70 * len(sets[a] | sets[b])]
    want = groups(pairs, sets)
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items() if i is not None} == {i: (len(s), want[i]) for i, s in sets.items()}
    assert want[503] == 502 and len(pairs) > 100


# ---- classifiers

def test_one_row_of_each_group_of_near_duplicates_stays(spark, documents):
    a, b, c = (prose(random.Random(i), 40) for i in (11, 12, 13))
    rows = [(1, a), (1, a), (None, b), (None, b), (2, a), (2, c), (3, None)]
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(rows), "").select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (None, b), (2, c), (3, None)], key=str)


def test_toxicity_finds_misspelt_words(documents):
    rng = random.Random(2)
    # Made-up insults, some of them misspelt in the texts to judge only.
    rows = [(prose(rng, 60).split(), i % 3 == 0) for i in range(400)]
    texts = []
    for k, (words, bad) in enumerate(rows):
        if bad:
            words[rng.randrange(60)] = "grumblesnout" if k < 300 else rng.choice(["grumblesnoutt", "grumblsnout", "xgrumblesnout"])
        texts.append(" ".join(words))
    labels = np.array([bad for _, bad in rows], dtype=float)
    model = toxicity.train(texts[:300], labels[:300])
    assert ((model.scores(texts[300:]) >= 0.5) == labels[300:]).mean() >= 0.95
    out = toxicity.score_toxicity(documents([(1, None), (2, ""), (2, "grumblesnout"), (None, "amber")]), model).collect()
    assert len(out) == 4 and all(0 <= r["score"] <= 1 for r in out)


def test_quality_ranks_held_out_texts(documents):
    rng = random.Random(3)
    good = [prose(rng, 50).capitalize() + "." for _ in range(200)]
    poor = [" ".join([rng.choice(WORDS).upper() + "!!"] * 25) for _ in range(200)]
    model = quality.train(good[:150] + poor[:150], np.array([1.0] * 150 + [0.0] * 150))
    assert (model.scores(good[150:]) >= 0.7).mean() >= 0.95 and (model.scores(poor[150:]) >= 0.7).mean() <= 0.05
    out = quality.score_quality(documents([(1, None), (2, ""), (None, "x")]), model)
    assert out.count() == 3 and "component" in out.columns


def test_quality_learns_from_every_labelled_text(spark, documents):
    rng = random.Random(4)
    good = [prose(rng, 5).capitalize() + "." for _ in range(9000)]
    poor = [" ".join([rng.choice(WORDS).upper() + "!!"] * 9000) for _ in range(3)]
    docs = documents([*enumerate(good + poor), (9003, "no label"), (9004, None), (9005, "left out")])
    labels = spark.createDataFrame([(i, int(i < 9000)) for i in range(9006) if i != 9003], "doc_id bigint, quality int")
    model = quality.fit_quality(docs, labels, "doc_id < 9005")
    assert np.allclose(model.mean, quality.measures(good + poor).mean(axis=0))
    assert (model.scores(good) >= 0.7).all() and (model.scores(poor) < 0.7).all()


# ---- pages

def test_main_text_of_pages(spark):
    page = ("<html><head><title>T</title><script>if (a<b) '</p>'</script></head><body><nav><a>Home {0}</a></nav><div class='ad'>Buy {0}</div>"
            "<div class='story'><h1>Title&nbsp;{0}</h1><p>First <b>bo</b>ld &amp; more<br>line<p>Second {0}</div>"
            "<div id='comments'>Nice {0}</div><footer>Us</footer>")
    rows = [(i, "https://a.example/x", page.format(i)) for i in range(5)] + [(9, "https://a.example/y", None), (10, None, "<p>Alone</p>"), (11, "", "")]
    got = {r["page_id"]: r["text"] for r in html.extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {**{i: f"Title {i} First bold & more line Second {i}" for i in range(5)}, 9: "", 10: "Alone", 11: ""}


def texts_of(spark, pages):
    rows = [(i, "https://a.example/x", page) for i, page in enumerate(pages)]
    return [r["text"] for r in html.extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string")).orderBy("page_id").collect()]


def test_all_parts_of_an_article_are_kept(spark):
    rng = random.Random(8)
    parts = [(prose(rng, 30), prose(rng, 20), prose(rng, 8)) for _ in range(6)]
    split = "<body><div class='top'>Our site, since 1990</div><div class='a'><p>{0}</div><div class='b'><p>{1}</div>"
    assert texts_of(spark, [split.format(*p) for p in parts]) == [f"{a} {b}" for a, b, _ in parts]
    numbered = "<body><article id='post-{3}' class='post-{3}'><p>{0}</article><article class='more'>{1}</article><div class='author'>{2}</div>"
    assert texts_of(spark, [numbered.format(*p, i) for i, p in enumerate(parts)]) == [f"{a} {b}" for a, b, _ in parts]


def test_a_word_in_a_class_does_not_hide_the_article():
    side = "<div class='sidebar'>Other stories</div>"
    story = "<p>A long story about a river and its boats, told in full.</p>"
    told = "A long story about a river and its boats, told in full."
    for page in (f"<body class='has-sidebar'>{story}{side}", f"<body><div class='content share-enabled'>{story}{side}</div>",
                 f"<body><main id='no-banner'>{story}</main>{side}", f"<body><form id='page'>{story}{side}</form>",
                 f"<body><article class='social'>{story}</article><div id='comments'><article>{'Well said. ' * 20}</article></div>"):
        assert html.extract(page) == told
    assert html.extract(f"<body><div class='ad'>{story * 3}</div><article>Short.</article>") == "Short."
    halves = "<body>" + f"<div class='share-enabled'>{story}</div>" * 3
    assert html.extract(halves) == " ".join([told] * 3)


def test_texts_of_the_template_go_and_copied_articles_stay(spark):
    rng = random.Random(9)
    stories = [prose(rng, 40) for _ in range(5)]
    page = "<body><article><p>{}</p><p class='x'>Get our weekly letter.</p><ul><li>Print<li>Send to a friend</ul><p>{}</article>"
    assert texts_of(spark, [page.format(s, s[::-1]) for s in stories]) == [f"{s} {s[::-1]}" for s in stories]
    copies = [f"<body><article><h1>Part {i}</h1><p>{stories[0]}</p><p>{stories[1]}</article>" for i in range(4)]
    assert texts_of(spark, copies) == [f"Part {i} {stories[0]} {stories[1]}" for i in range(4)]


# ---- benchmark leaks

def test_every_item_within_the_edit_budget_is_found(spark, documents):
    rng = random.Random(5)
    items = [prose(rng, 20) for _ in range(12)]
    rows = []
    for i in range(60):
        text = list(items[i % 12])
        for _ in range(int(len(text) * decontamination.EDITS) * (i % 3) // 2):
            text[rng.randrange(len(text))] = "q"
        rows.append((i, prose(rng, i) + "\n" + "".join(text).upper() + " -- " + prose(rng, 5)))
    rows += [(100 + i, prose(rng, 300)) for i in range(20)] + [(200, None), (201, "")]
    bench = spark.createDataFrame([*enumerate(items), (98, "short"), (99, None)], "item_id bigint, text string")
    got = {r["doc_id"]: [x["item_id"] for x in r["leaks"]] for r in decontamination.find_leaks(documents(rows), bench).collect()}
    assert got == {i: [i % 12] if i < 60 else [] for i, _ in rows}


# ---- pieces


def test_short_items_are_found_word_for_word(spark, documents):
    bench = spark.createDataFrame([(1, "Who wrote it?"), (2, "6 x 7"), (3, "?!"), (4, None)], "item_id bigint, text string")
    rows = [(1, "He asked: who  wrote it - and left."), (2, "Who wrote item 6 x 77"), (3, "6 x 7"), (4, None), (5, "")]
    got = {r["doc_id"]: [tuple(x) for x in r["leaks"]] for r in decontamination.find_leaks(documents(rows), bench).collect()}
    assert got == {1: [(1, 0)], 2: [], 3: [(2, 0)], 4: [], 5: []}


def test_segmentations_differ_and_decode_to_the_text(documents, vocabulary):
    rows = [(1, "Hello  world\n\tnaïve ▁ 😀"), (2, ""), (3, None), (4, "a" * 300), (None, "x y")]
    sampled = pieces.sample_segmentations(documents(rows), vocabulary, count=3)
    text = {(r["doc_id"], r["sample"]): r["text"] for r in pieces.decode_segmentations(sampled, vocabulary).collect()}
    assert all(t == (dict(rows)[i] or "") for (i, _), t in text.items())
    found = [(r["doc_id"], tuple(r["ids"])) for r in sampled.collect()]
    assert len(found) == len(set(found)) == 3 + 1 + 1 + 3 + 3


def test_sampled_pieces_come_with_their_text(spark, documents, tmp_path):
    rows = [(1, "Hello  world\n\tagain"), (2, ""), (3, "x y")]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.sampled_pieces(spark, str(tmp_path)).collect()
    assert len(found) == 5 and all(r["text"] == dict(rows)[r["doc_id"]] and (r["ids"] or not r["text"]) for r in found)


def test_long_words_are_drawn_to_their_end(vocabulary):
    word = "".join(random.Random(14).choices("abcdefghij", k=2000))
    for found in pieces.segmentations([word] * 5, list(range(5)), pieces._Pieces(vocabulary), 3):
        assert len({tuple(ids) for ids, _, _ in found}) == 3
        assert all(vocabulary.decode(ids.tolist()) == word for ids, _, _ in found)


def test_samples_follow_the_lattice(vocabulary):
    n = 4000
    drawn = pieces.segmentations(["grove"] * n, list(range(n)), pieces._Pieces(vocabulary), 2)
    chance = {tuple(ids): np.exp(p) for found in drawn for ids, p, _ in found}
    first = [tuple(found[0][0]) for found in drawn]
    for ids in sorted(chance, key=chance.get)[-3:]:
        assert abs(first.count(ids) / n - chance[ids]) < 0.03


def test_words_met_before_are_cut_the_same_way_without_new_work(vocabulary):
    table = pieces._Pieces(vocabulary)
    pieces.segmentations(["amber grove", "naïve 😀"], [1, 2], table, 2)
    later = pieces.segmentations(["jetty grove 😀"], [3], table, 2)
    held = table.words.lattice
    assert pieces.segmentations(["grove jetty"], [4], table, 2) and table.words.lattice is held
    fresh = pieces.segmentations(["jetty grove 😀"], [3], pieces._Pieces(vocabulary), 2)
    assert [ids.tolist() for ids, _, _ in later[0]] == [ids.tolist() for ids, _, _ in fresh[0]]


def test_words_that_begin_alike_share_the_work(vocabulary):
    table = pieces._Pieces(vocabulary)
    text = " ".join(f"grove{end}" for end in ("", "s", "r", "rs", "rsé"))
    pieces.segmentations([text], [1], table, 2)
    assert len(table.words.lattice.degree) == 1 + len(" grove") + len("s") + len("rsé")
    alone = pieces.segmentations(["groversé"], [1], pieces._Pieces(vocabulary), 2)
    assert [(i.tolist(), *p) for i, *p in pieces.segmentations(["groversé"], [1], table, 2)[0]] == [(i.tolist(), *p) for i, *p in alone[0]]


def test_segmentations_are_decoded_together(vocabulary):
    texts = ["grove", "naïve 😀", "", " two  blanks\n"]
    ids = [found[0][0] for found in pieces.segmentations(texts, [1, 2, 3, 4], pieces._Pieces(vocabulary), 1)]
    rows = pa.array([None, *ids, None], pa.list_(pa.int32()))
    assert vocabulary.decode_all(rows) == [None, *texts, None]
    assert vocabulary.decode_all(rows[2:4]) == texts[1:3]


# ---- shards

def test_equal_texts_share_a_shard_unless_they_fill_more_than_one(documents):
    rows = [(i, f"text {i} " * 20) for i in range(3000)] + [(10_000 + i, "a text that many have " * 8) for i in range(700)]
    got = sharding.shard_by_size(documents(rows), shards=4).toPandas()
    size = got.groupby("shard")["size"].sum()
    assert size.max() < 1.05 * size.min()
    assert got[got["doc_id"] >= 10_000]["shard"].nunique() == 1
    got = sharding.shard_by_size(documents(rows), shards=16).toPandas()
    size = got.groupby("shard")["size"].sum()
    assert size.max() < 1.05 * size.min()
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])


def test_shards_are_even_and_slots_have_no_gaps(documents):
    rng = random.Random(6)
    rows = [(i, prose(rng, rng.randrange(40))) for i in range(3000)] + [(5000 + i, "the same text " * 5) for i in range(1500)] + [(None, None)] * 3
    got = sharding.shard_by_size(documents(rows), shards=8).toPandas()
    size = got.groupby("shard")["size"].sum()
    assert len(got) == len(rows) and size.max() - size.min() <= 0.02 * size.mean()
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])
    assert sharding.shard_by_size(documents([])).count() == 0


# ---- columns of any name

def test_columns_of_any_name_come_back_unchanged(spark, tmp_path):
    names = ["_id", "_gone", "_key", "_stay", "_parts", "_row", "leaks", "score", "predicted", "others", "a.b"]
    passage = "\n".join(f"line {n} of a passage that two documents share" for n in range(6))
    docs = spark.createDataFrame([(1, passage, *names), (2, f"its own start\n{passage}", *names), (3, None, *names)],
                                 ["doc_id", "text", *names])
    spark.createDataFrame([(1, "What is the capital of the country in question?")], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = lines.remove_repeated_lines(docs)
    assert left.columns == [*docs.columns, "removed_lines"]
    assert sorted((r["doc_id"], r["removed_lines"], *r[2:-1]) for r in left.collect()) == [(1, 0, *names), (2, 6, *names), (3, 0, *names)]
    named = docs.withColumn("removed_lines", F.lit("own"))
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_benchmark_leaks):
        got = stage(spark, named, str(tmp_path))
        assert got.columns == named.columns
        assert {tuple(r[2:]) for r in got.collect()} == {(*names, "own")}
