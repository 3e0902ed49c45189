import random

from stayline.llm.quality import choose_documents


def test_the_target_is_kept_and_the_rest_goes(spark, documents):
    """Made-up prose against made-up shouting; half of the labels are withheld from the operator."""
    r = random.Random(0)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(3))
    rows = [(k, " ".join(word() + ("!!" if k % 4 == 0 else "") for _ in range(r.randint(20, 300)))) for k in range(800)]
    labels = spark.createDataFrame([(k, int(k % 4 > 0), 0) for k in range(400)] + [(None, 1, 0), (401, None, None)], "doc_id long, quality int, toxic int")
    got = {x.id: x for x in choose_documents(documents([*rows, (900, None), (901, " "), (None, "abc")]), labels).collect()}
    assert len(got) == 803 and not got[900].kept and not got[901].kept
    unseen = [k for k in range(400, 800)]
    right = sum(got[k].kept == (k % 4 > 0) for k in unseen)
    assert right >= 0.98 * len(unseen)


def test_without_labels_all_documents_with_words_are_kept(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    got = choose_documents(documents([(1, "a b"), (2, None)]), labels).collect()
    assert {x.id: x.kept for x in got} == {1: True, 2: False}
    assert choose_documents(documents([]), labels).collect() == []
