"""Document fingerprints: sums of lines, equality whatever their order, likeness."""

from pyspark.sql import functions as F

from rostersync.llm.fingerprints import as_text, delete_lines, fingerprint, insert_lines, likeness


def _fingerprints(documents, texts):
    rows = documents(enumerate(texts)).select("doc_id", fingerprint(F.col("text")).alias("f")).collect()
    return [r["f"] for r in sorted(rows, key=lambda r: r["doc_id"])]


def test_equal_lines_in_any_order_have_equal_fingerprints(documents):
    texts = ["a b\nc\nc", "c\na b\nc", "a b\nc", "a b c\nc", "a b\nc\nc\n", "", None, "\n", "É 漢字漢字", "word " * 30_000]
    f = _fingerprints(documents, texts)
    assert f[0] == f[1] and f[5] == f[6]
    assert len({tuple(x) for x in f}) == len(texts) - 2
    assert documents([]).select(fingerprint(F.col("text"))).count() == 0


def test_lines_are_inserted_and_deleted_by_their_own_fingerprint(documents, spark):
    head, tail = "one two three four five six seven\neight", "nine\nnine\nten eleven"
    a, b, both = _fingerprints(documents, [head, tail, f"{tail}\n{head}"])
    row = spark.createDataFrame([(a, b, both)], "a array<bigint>, b array<bigint>, c array<bigint>").select(
        insert_lines(F.col("a"), F.col("b")), delete_lines(F.col("c"), F.col("b")),
        insert_lines(delete_lines(F.col("a"), F.col("c")), F.col("c"))).first()
    assert row[0] == both and row[1] == a and row[2] == a


def test_likeness_is_near_the_cosine_of_the_counts_of_runs(documents, spark):
    def text(numbers):
        return "\n".join(f"line {n} has six words here" for n in numbers)
    texts = [text(range(400)), text(range(200, 600)), text(range(1000, 1400)), ""]
    first, half, other, empty = _fingerprints(documents, texts)
    got = spark.createDataFrame([(1, first, half), (2, first, other), (3, first, first), (4, first, empty), (5, None, first)],
                                "n int, a array<bigint>, b array<bigint>")
    got = {r["n"]: r["l"] for r in got.select("n", likeness(F.col("a"), F.col("b")).alias("l")).collect()}
    assert abs(got[1] - 0.5) < 0.25 and got[2] < 0.3 and got[3] == 1 and got[4] == 0 and got[5] is None
    assert documents([(1, "a")]).select(as_text(fingerprint(F.col("text")))).first()[0].count(" ") == 72
