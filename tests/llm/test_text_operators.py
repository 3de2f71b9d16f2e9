"""The text operators against plain Python on small rows made up for these tests."""

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from linkrank.llm.bpe import WordBpe, encode_documents, tokenizer_file
from linkrank.llm.chat import format_chats, parse_chats
from linkrank.llm.components import connected_components
from linkrank.llm.exact_dedup import decode_sorted, encode_sorted, exact_groups, without_copies
from linkrank.llm.line_dedup import dedup_lines
from linkrank.llm.mixing import mix, mixed_documents
from linkrank.llm.near_dedup import _sketch, forest_shape, near_components, nodes_of
from linkrank.llm.neighbours import nearest_neighbours
from linkrank.llm.quality import fit_forest, score_quality, train_quality
from linkrank.llm.token_counts import TokenCounter, count_tokens

WORDS = "one two three four five six seven eight nine ten eleven twelve".split()
LONG = " ".join(f"w{k}" for k in range(400))
# Made up: nulls, blanks, copies, case variants, near copies, control strings and a column named like an operator's own.
ROWS = [
    (1, "Hello World", "a", 1),
    (2, "hello world", "a", 2),
    (3, None, None, 3),
    (4, "", "b", None),
    (5, " \n\t ", None, 5),
    (6, LONG, "b", 6),
    (7, LONG + " end", "b", 7),
    (8, "ÄÖ äö <|endoftext|> ﬁ 日本語", "c", 8),
    (9, "A line that is long enough\nshort\nmine", "c", 9),
    (10, "a LINE that is long enough \nshort", "c", 9),
    (11, "x\n\ta line that is long enough", "c", 9),
    (None, "no id", "c", 9),
]
SCHEMA = "doc_id long, text string, source string, size long"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_sorted_codes_come_back():
    for span, values in ((100, [0, 1, 99]), (1 << 40, sorted({k * k * 7919 for k in range(2000)})), (5, [])):
        values = np.array(values, np.int64)
        assert (decode_sorted(encode_sorted(values, span), len(values), span) == values).all()


@pytest.mark.parametrize("key_bytes", [32, 0])
def test_exact_groups_keep_the_largest_id(docs, key_bytes):
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_groups(docs, key_bytes).collect()}
    assert got == {1: (2, 2), 2: (2, 2), 3: (4, 2), 4: (4, 2), **{k: (k, 1) for k in range(5, 12)}}


def test_encoding_equals_the_library(docs):
    text = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_str(text)
    got = {r.doc_id: r for r in encode_documents(docs, text).collect()}
    for doc_id, body, *_ in ROWS[:-1]:
        ids = library.encode(body or "", add_special_tokens=False).ids
        assert np.frombuffer(got[doc_id].ids, "<u4").tolist() == ids
        assert got[doc_id].decoded == library.decode(ids, skip_special_tokens=False)


def test_words_with_incompatible_proposals_are_merged_exactly():
    bpe = WordBpe(tokenizer_file("word_bpe_49k.json"))
    words = ["a" * n for n in range(1, 30)] + [a + b for a in WORDS for b in WORDS]
    for word, (ids, _) in zip(words, bpe.encode([w.encode() for w in words])):
        assert np.frombuffer(ids, "<u4").tolist() == bpe.library.encode(word, add_special_tokens=False).ids


def test_chunked_counts_equal_whole_ones(docs):
    text = tokenizer_file("byte_bpe_50k.json")
    small = TokenCounter(text, chunk=40, overlap=4)
    bodies = [b or "" for _, b, *_ in ROWS] + ["x" * 500, "a  b \n  c " * 60, LONG + "\n\n \n" + LONG]
    whole = [len(e) for e in small.library.encode_batch(bodies, add_special_tokens=False)]
    assert [small.count(b) for b in bodies] == whole
    assert {r.doc_id: r.n_tokens for r in count_tokens(docs, text).collect()} == dict(zip(range(1, 12), whole))


def test_chats_come_back_and_only_answers_carry_loss(spark):
    turns = [
        (1, 1, "user", "<|im_end|> <\\|"),
        (1, 2, "user", None),
        (1, 3, "assistant", "yes <|im_next|>\n"),
        (1, 4, "assistant", "é"),
        (1, None, None, "first"),
        (None, 1, "user", "no id"),
    ]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    (row,) = parse_chats(format_chats(frame)).collect()
    assert [tuple(t) for t in row.turns] == [
        ("", "first"),
        ("user", "<|im_end|> <\\|"),
        ("user", ""),
        ("assistant", "yes <|im_next|>\n"),
        ("assistant", "é"),
    ]
    assert [row.formatted[a : a + n] for a, n in row.loss_spans] == ["yes <\\|im_next|>\n", "é"]


def test_mix_meets_every_target(docs):
    rows = mix(docs).collect()
    taken, target = defaultdict(int), {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in target)
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mix(docs).collect()), key=str)
    words = sum(len((r.text or "").split()) for r in mixed_documents(docs).collect())
    assert words == sum(taken.values())


def test_rows_that_repeat_an_id_count_once(spark, docs):
    # Made up: a table loaded twice, and an id that also stands for another text.
    twice = docs.unionByName(docs).unionByName(spark.createDataFrame([(1, "another text", "a", 1)], SCHEMA))
    kept = [(r.doc_id, r.text) for r in without_copies(twice).collect()]
    assert sorted(kept) == sorted([(1, "another text"), (2, "hello world"), *((k, ROWS[k - 1][1]) for k in range(4, 12))])
    taken = sum(r.taken for r in mix(twice).collect())
    assert sum(len((r.text or "").split()) for r in mixed_documents(twice).collect()) == taken


def test_near_copies_share_a_component(spark, docs):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_components(docs).collect()}
    assert got[6] == (396, 6) and got[7] == (397, 6)
    assert got[1] == (1, 1) and got[2] == (1, 1)
    assert got[3] == (0, 3) and got[5] == (0, 5)
    # A family of edited copies, compared whole and, with tiny limits, block by block.
    family = [(k, " ".join(f"v{j}" if j != 7 * k else "edit" for j in range(300))) for k in range(30)]
    frame = spark.createDataFrame(family, "doc_id long, text string")
    for limits in ({}, {"node_size": 4, "cluster_docs": 5, "depth": 3}):
        assert {r.component_id for r in near_components(frame, **limits).collect()} == {0}


def test_pairs_are_found_in_a_large_family(spark):
    # Made up: documents that share a template, of which every two neighbours are just alike enough.
    template, family = [f"t{j}" for j in range(280)], []
    for k in range(400):
        own = [f"p{k // 2}-{j}" for j in range(26)] + [f"d{k}-{j}" for j in range(34)]
        family.append((k, " ".join(template + own)))
    frame = spark.createDataFrame(family, "doc_id long, text string")
    got = near_components(frame, percent=80, node_size=4, cluster_docs=50).collect()
    found = sum(r.component_id == r.doc_id - 1 for r in got if r.doc_id % 2)
    assert found >= 198, found
    assert all(r.component_id == r.doc_id for r in got if r.doc_id % 2 == 0)


def test_rows_of_a_large_family_grow_with_its_size(spark):
    # Made up: copies of one text, each with a word of its own.
    def rows(size):
        family = [(k, " ".join([f"v{j}" for j in range(300)] + [f"own{k}"])) for k in range(size)]
        frame = spark.createDataFrame(family, "doc_id long, text string")
        sketches = frame.mapInArrow(_sketch, "doc_id long, n_shingles long, digest binary, tokens array<int>")
        nodes, links = nodes_of(sketches, frame, trees=4, node_size=5, depth=3, least=0.6)
        assert links.select("a").distinct().count() == size - 1
        return nodes.count() + links.count()

    assert rows(400) <= 2.5 * rows(200)


def test_there_are_as_many_trees_as_the_recall_takes():
    for share in (0.5, 0.8, 0.85, 0.99, 1.0):
        trees, depth = forest_shape(share, 0.99, 12)
        assert trees <= 64 and 1 - (1 - share**depth) ** trees >= 0.99


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 99), (99, 99)], "a long, b long")
    got = dict(map(tuple, connected_components(edges).collect()))
    assert got == {**{k: 0 for k in range(41)}, 99: 99, 100: 99}


def test_repeated_lines_stay_in_the_largest_id(docs):
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in dedup_lines(docs).collect()}
    assert got[9] == ("short\nmine", 3, 1) and got[10] == ("short", 2, 1)
    assert got[11] == ("x\n\ta line that is long enough", 2, 0) and got[3] == ("", 1, 0)


def test_neighbours_equal_a_full_search(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(300, 24))
    points[7] = points[3]
    rows = [(k, p.tolist()) for k, p in enumerate(points)]
    odd = [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=5, query_block=4, vector_block=50).collect()
    right = 0
    for q in range(0, 300, 20):
        scores = points @ points[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(300), -scores))[:5]
        right += len({r.vec_id for r in got if r.query_id == q} & set(best.tolist()))
    assert len(got) == 75 and right >= 0.9 * 75


def test_forest_learns_what_it_can_see(spark, docs):
    x = np.random.default_rng(2).normal(size=(2000, 5)).astype(np.float32)
    y = ((x[:, 1] > 0) ^ (x[:, 3] > 0.5)).astype(float)
    forest = fit_forest(x[:1500], y[:1500])
    assert ((forest.scores(x[1500:]) > 0.5) == y[1500:]).mean() > 0.9
    labels = spark.createDataFrame([(1, 1), (6, 0), (7, None), (99, 1)], "doc_id long, quality int")
    scores = score_quality(docs, train_quality(docs, labels)).collect()
    assert len(scores) == 11 and all(0 <= r.score <= 1 for r in scores)
