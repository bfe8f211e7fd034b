"""Corpus operators against plain versions, on stored tables and on small made-up rows."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import expected
from folders import sf_dir
from repeatlens.llm import byte_pairs, common_lines, exact_duplicates, language, near_duplicates, neighbours, packing, personal_data, quality, repeated_passages

PASSAGE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
# Made-up texts with what real ones seldom have: nothing, blanks only, other scripts, ties, copies that differ in case.
ODD = [
    (1, None), (2, ""), (3, "  \n\t "), (4, PASSAGE), (5, PASSAGE.upper()), (6, f"start {PASSAGE}\nend"), (7, f"{PASSAGE} {PASSAGE}"),
    (8, "漢字 かな 😀 é"), (9, "\n\n"), (10, "x"), (11, "X"), (12, "long " * 30000), (13, "a\x00b | c"), (14, f"start {PASSAGE}\nend"),
]


@pytest.fixture(scope="module", params=["odd rows", "odd", "sf0.001"])
def docs(request, spark):
    if request.param == "odd rows":  # with a further column whose name the operators use themselves
        return spark.createDataFrame([(i, t, "x") for i, t in ODD], "doc_id long, text string, component string")
    return spark.read.parquet(f"{sf_dir(request.param)}/documents.parquet")


def texts(docs):
    return [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]


def by_id(df, *columns):
    rows = df.select("doc_id", *columns).collect()
    out = {r[0]: tuple(r)[1:] for r in rows}
    assert len(out) == len(rows)
    return out


def test_exact_duplicates(docs):
    found = exact_duplicates.exact_duplicates(docs, keep="largest")
    assert by_id(found, "keep_id", "group_size", "kept", "text_sha256") == expected.exact_duplicates(texts(docs))


@pytest.mark.parametrize("min_docs", [2, 10])
def test_common_lines(docs, min_docs):
    found = common_lines.drop_common_lines(docs, min_docs=min_docs)
    assert by_id(found, "n_lines", "n_dropped", F.sha2("text", 256)) == expected.common_lines(texts(docs), min_docs)


def test_repeated_passages(docs):
    found = repeated_passages.drop_repeated_passages(docs)
    assert by_id(found, "n_words", "n_removed", F.sha2("text", 256)) == expected.repeated_passages(texts(docs))


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates(docs, percent):
    found = near_duplicates.near_duplicates(docs, percent=percent)
    assert by_id(found, "n_shingles", "component_id", "kept") == expected.near_duplicates(texts(docs), percent)


def test_near_duplicates_in_several_chunks(spark, monkeypatch):
    """A group larger than a chunk: a chain of texts in which only neighbours are similar."""
    monkeypatch.setattr(near_duplicates, "CHUNK", 8)
    monkeypatch.setattr(near_duplicates, "SEEDS", 1)
    rows = [(i, " ".join(f"w{k}" for k in range(3 * i, 3 * i + 60))) for i in range(40)] + [(100 + i, f"{PASSAGE} {i}") for i in range(30)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent=80)
    assert by_id(found, "n_shingles", "component_id", "kept") == expected.near_duplicates(rows, 80)


def test_personal_data(docs):
    spans = F.transform("spans", lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string")))
    found = by_id(personal_data.personal_data(docs), spans)
    assert {i: [s for s in own if not s.startswith("term")] for i, (own,) in found.items()} == {i: expected.personal_data(t or "") for i, t in texts(docs)}


def test_personal_data_masks_disclosing_words(spark):
    """Made-up people and addresses: one word is only ever seen beside one address."""
    rows = [(i, f"zebrafish {w} kim@mail.test {w} again") for i, w in enumerate(["asked", "told", "wrote", "met", "saw", "heard"])]
    rows += [(10 + i, f"again someone asked +1 (200) 555-01{i % 100:02d} 😀") for i in range(200)]
    found = {r["doc_id"]: r for r in personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[3]["masked"] == "[TERM] met [EMAIL] met again"
    assert found[12]["masked"] == "again someone asked [PHONE] 😀"


def test_personal_data_masks_disclosing_words_beside_punctuation(spark):
    """Made-up people and addresses: the word always has a comma, colon, bracket or full stop next to it."""
    rows = [(i, f"{name} {w} <kim@mail.test> {w} again") for i, (name, w) in enumerate([("Zebrafish,", "asked"), ("(zebrafish)", "told"), ("zebrafish:", "wrote"), ("'zebrafish'", "met"), ("so/zebrafish", "saw"), ("zebrafish.", "heard")])]
    rows += [(10 + i, f"again someone asked +1 (200) 555-01{i % 100:02d} 😀") for i in range(200)] + [(500, "😀 It was Zebrafish, or zebrafish. Not zebrafishes")]
    found = {r["doc_id"]: r["masked"] for r in personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i] for i in range(6)] == [f"{name} <[EMAIL]> {w} again" for name, w in [("[TERM], asked", "asked"), ("([TERM]) told", "told"), ("[TERM]: wrote", "wrote"), ("'[TERM]' met", "met"), ("so/[TERM] saw", "saw"), ("[TERM]. heard", "heard")]]
    assert found[500] == "😀 It was [TERM], or [TERM]. Not zebrafishes"
    assert found[12] == "again someone asked [PHONE] 😀"


def test_byte_pairs_match_the_tokenizers_library(docs):
    path = byte_pairs.tokenizer_path()
    library = Tokenizer.from_file(path)
    coded = byte_pairs.decode(byte_pairs.encode(docs, path), path, into="back")
    want = {i: (library.encode(t or "", add_special_tokens=False).ids, t or "") for i, t in texts(docs)}
    assert by_id(coded, "ids", "back") == want


@pytest.mark.parametrize("text", ["a <|endoftext|>  b<|endoftext|>", "aaaaaaa aaaa", "   \n\n x 's'll don't", "é\x00漢字 123 　 x"])
def test_byte_pairs_of_odd_texts(text):
    path = byte_pairs.tokenizer_path()
    ids = next(byte_pairs.Encoder(path).encode(pa.array([text]))).tolist()
    assert ids == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_packing(docs):
    path = byte_pairs.tokenizer_path()
    library = Tokenizer.from_file(path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, path).orderBy("doc_id", "piece").collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in texts(docs):
        ids, start = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4"), 0
        assert len(pieces[i]) == -(-len(ids) // 1024)
        for k, r in enumerate(pieces[i]):
            part = ids[start : start + r["length"]]
            assert (r["piece"], r["start"], r["ids_crc32"]) == (k, start, zlib.crc32(part.tobytes()))
            start += r["length"]
        assert start == len(ids)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024


def test_packing_keeps_other_columns(spark):
    """Made-up pieces with columns named like the operator's own."""
    names = ("dealt", "inside", "earlier", "number", "row", "a.b")
    rows = [(i, 0, 300 + i % 3, *(f"{c}{i}" for c in names), "old") for i in range(30)]
    pieces = spark.createDataFrame(rows, ["doc_id", "piece", "length", *names, "offset"])
    packed = packing.pack(pieces)
    assert packed.columns == ["doc_id", "piece", "length", *names, "sequence_id", "offset"]
    found = sorted(map(tuple, packed.collect()))
    assert [r[:-2] for r in found] == [r[:-1] for r in rows]
    assert len({r[-2:] for r in found}) == 30 and len({r[-2] for r in found}) == 10


def test_packing_plan_is_close_to_the_bound():
    counts = {int(k): int(n) for k, n in zip(*np.unique(np.random.default_rng(1).integers(1, 1025, 20000), return_counts=True), strict=True)}
    plan, used = packing.plan_packing(counts), defaultdict(int)
    for lengths, n in plan:
        assert sum(lengths) <= 1024
        for length in lengths:
            used[length] += n
    assert used == counts
    assert sum(n for _, n in plan) <= 1.01 * sum(k * n for k, n in counts.items()) / 1024 + 1


def test_language_on_held_out_documents(spark):
    found = language.predicted_languages(spark, sf_dir("sf0.01")).join(spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right, all_rows = found.where("held_out").agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("lang")).first()
    assert right >= 0.98 * all_rows > 0


def test_unknown_languages_are_rejected(spark):
    """Sentences made up for the test in languages that no training text has, and each known language left out in turn."""
    unseen = [
        "Сегодня утром мы пошли на рынок, чтобы купить свежий хлеб и немного овощей для супа.", "今天早上我们去市场买了新鲜的面包和一些做汤用的蔬菜。",
        "Tänä aamuna menimme torille ostamaan tuoretta leipää ja vähän vihanneksia keittoon.", "Dzisiaj rano poszliśmy na targ, żeby kupić świeży chleb i trochę warzyw na zupę.",
        "Sáng nay chúng tôi đi chợ để mua bánh mì tươi và một ít rau để nấu súp.", "Σήμερα το πρωί πήγαμε στην αγορά για να αγοράσουμε φρέσκο ψωμί.",
        "xkcd qwrtz bvnmk lpfgh zzxrq tttkw bcdfg hjklm npqrs vwxzz kkrtp dfghb mnbvc",
    ]
    docs = spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet").where("lang is not null and text rlike '[a-z]'")
    taught = docs.where("doc_id % 2 = 0")
    model = language.fit_language_model(taught)
    found = language.identify(spark.createDataFrame([(t,) for t in unseen], "text string"), model).where("accepted")
    assert found.count() == 0
    assert language.identify(docs.where("doc_id % 2 = 1"), model).agg(F.avg(F.col("accepted").cast("int"))).first()[0] >= 0.99
    for left_out in ("de", "es", "fr"):
        model = language.fit_language_model(taught.where(F.col("lang") != left_out))
        accepted = language.identify(docs.where("doc_id % 2 = 1"), model).groupBy((F.col("lang") == left_out).alias("unknown")).agg(F.avg(F.col("accepted").cast("int"))).collect()
        shares = dict(map(tuple, accepted))
        assert shares[False] >= 0.99 and shares[True] <= 0.2, (left_out, shares)


def test_language_of_texts_without_letters(spark, docs):
    model = language.train(["the cat and the dog"] * 5 + ["der Hund und die Katze"] * 5, ["en"] * 5 + ["de"] * 5)
    for r in language.identify(docs, model).select("text", "lang_pred", "score", "accepted").collect():
        letters = any(map(str.isalpha, r["text"] or ""))
        assert (r["lang_pred"] != "und") == letters and 0 <= r["score"] <= 1 and (letters or not r["accepted"])


def test_quality_keeps_good_documents(spark):
    """Learned from half of the labels, judged on the other half; toxic texts show by single words, which takes some thousand labels."""
    path = sf_dir("sf0.1")
    labels = spark.read.parquet(f"{path}/labels.parquet").groupBy("doc_id").agg(F.min(F.expr("quality = 1 and toxic = 0")).alias("good"))
    half = labels.where("doc_id % 2 = 0")
    scored = quality.quality(spark.read.parquet(f"{path}/documents.parquet"), half, site="source", section="lang").join(labels.where("doc_id % 2 = 1"), "doc_id")
    shares = {r["good"]: r["kept"] for r in scored.groupBy("good").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[True] > 0.9 and shares[False] < 0.5


def test_quality_learns_rare_telling_words():
    """Made-up texts: each toxic one is marked by a single word, which 12 of 3000 texts have."""
    rng = np.random.default_rng(4)
    prose = lambda: " ".join(f"word{k}" for k in rng.integers(0, 300, 40))
    texts = [prose() for _ in range(1500)] + [f"spam {prose()}" for _ in range(300)] + [f"grobian{k % 100} {prose()}" for k in range(1200)]
    weights, bias = quality.train(texts, [True] * 1500 + [False] * 1500, ["good"] * 1500 + ["bad"] * 300 + ["toxic"] * 1200)
    unseen = pa.record_batch({"text": pa.array([f"grobian{k} {prose()}" for k in range(50)] + [prose() for _ in range(50)])})
    kept = next(quality._scored([unseen], weights, bias)).column("text_score").to_numpy() >= 0.5
    assert kept[:50].mean() < 0.1 and kept[50:].mean() > 0.9


def test_quality_draws_toxic_documents_by_themselves(spark):
    """Made-up texts: toxic ones are a fiftieth of the bad ones, and the sample is small."""
    rng = np.random.default_rng(4)
    prose = lambda: " ".join(f"word{k}" for k in rng.integers(0, 300, 40))
    kinds = ["good"] * 1000 + ["spam"] * 3000 + ["grobian"] * 60
    rows = [(i, f"{'' if kind == 'good' else kind} {prose()}", kind, "a") for i, kind in enumerate(kinds)] + [(9000 + i, f"grobian {prose()}", "unseen", "a") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string, site string")
    labels = docs.where("kind != 'unseen'").selectExpr("doc_id", "kind = 'good' as good", "kind = 'grobian' as toxic")
    kept = quality.quality(docs, labels, site="site", section="site", rows=100).where("kept")
    assert kept.where("doc_id >= 9000").count() < 10 and kept.where("doc_id < 1000").count() > 900


def test_sparse_sections_shrink_toward_the_corpus(spark):
    rows = [("a", "x", 0.9)] * 500 + [("b", "x", 0.3)] * 500 + [("b", "y", 0.9)]
    rates = {(r["site"], r["section"]): r["section_rate"] for r in quality.shrunk(spark.createDataFrame(rows, "site string, section string, text_score double")).collect()}
    assert rates["a", "x"] > 0.85 and rates["b", "x"] < 0.35 and rates["b", "y"] < 0.7


@pytest.mark.parametrize(("relaxation", "shard_rows", "query_rows"), [(1.0, 8192, 8192), (1.0, 100, 16), (2.0, 100, 16)])
def test_neighbours(spark, monkeypatch, relaxation, shard_rows, query_rows):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", query_rows)
    monkeypatch.setattr(neighbours, "LEAF", 30)
    rng = np.random.default_rng(2)
    # Made-up vectors: many equal ones, and some that take no part.
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(1500, 8)).round(3))] + [(2000 + i, [1.0] * 8) for i in range(300)]
    odd = [(5000, None), (5020, [0.0] * 8), (5040, [float("nan")] * 8), (5060, [None] * 8), (5080, [1.0, 2.0])]
    table = spark.createDataFrame(vectors + vectors[:50] + odd, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest(table, table.where("vec_id % 20 = 0"), relaxation=relaxation).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    ids, matrix = np.array([i for i, _ in vectors]), np.array([v for _, v in vectors])
    assert set(found) == set(ids[ids % 20 == 0].tolist())
    hits = 0
    for i, own in found.items():
        products = np.where(ids == i, -np.inf, matrix @ matrix[np.flatnonzero(ids == i)[0]]).round(9)
        want = ids[np.lexsort((ids, -products))[:20]].tolist()
        hits += len(set(want) & set(own))
        assert relaxation > 1 or own == want
    assert hits >= 0.9 * 20 * len(found)


def test_neighbours_search_only_regions_within_reach():
    """Made-up clusters far apart: a query with a bound visits few regions, and each vector belongs to one."""
    rng = np.random.default_rng(3)
    points = (rng.normal(size=(32, 8)) * 20).repeat(100, axis=0) + rng.normal(size=(3200, 8))
    tree, order = neighbours.VantageTree.grown(points, 5)
    assert sorted(order) == list(range(3200)) and tree.bounds(3200, 5) == list(range(0, 3201, 100))
    visits = np.zeros(3200, int)
    for worst, most in ((-np.inf, 1), (5.0, 8)):
        visits[:] = 0
        tree.visit(points, np.full(3200, worst), 1.0, 0.0, lambda leaf, rows: np.add.at(visits, rows, 1))
        assert visits.min() >= 1 and visits.mean() <= most


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    path = byte_pairs.tokenizer_path()
    labels = spark.createDataFrame([], "doc_id long, good boolean")
    results = [
        exact_duplicates.exact_duplicates(none), common_lines.drop_common_lines(none), repeated_passages.drop_repeated_passages(none), near_duplicates.near_duplicates(none),
        personal_data.personal_data(none), packing.pack_documents(none, path), byte_pairs.encode(none, path), language.identify(none, language.fit_language_model(none)),
        quality.quality(none, labels, site="source", section="lang"), neighbours.nearest(*[spark.createDataFrame([], "vec_id long, embedding array<float>")] * 2),
    ]
    assert [df.count() for df in results] == [0] * len(results)
