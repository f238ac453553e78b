import pytest

# Made-up texts with the odd cases: null, blank, short, repeated, very long and multilingual ones.
STORY = " ".join(f"w{i * 7919 % 997}" for i in range(300))
TEXTS = {
    9: STORY,
    3: STORY,
    4: STORY.replace("w0 ", "changed ", 1),
    12: None,
    5: "",
    6: " \n\t ",
    7: "only three words",
    8: "Only THREE words",
    10: "x" * 5000,
    11: "été ça\nété ça\nplus loin dans la forêt # 1 | 2",
    13: STORY[:700] + " " + " ".join(f"other{i}" for i in range(200)),
    14: " ".join(["again and again we say"] * 30),
    15: "\n".join(["a line of six plain words"] * 3 + [" ".join(f"u{i * k}x{i + k}" for k in range(2, 9)) for i in range(9)]),
}


@pytest.fixture()
def docs(spark):
    """The texts with an extra column whose name operators also use inside."""
    rows = [(i, t, "en" if i % 2 else None, "part") for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, part string").repartition(3, "doc_id")


@pytest.fixture()
def no_docs(docs):
    return docs.where("false")
