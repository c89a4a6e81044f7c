"""Which lines recur and which were said only once. All texts are made up."""

from __future__ import annotations

from cellcohort.llm.line_templates import drop_recurring_lines


def kept(spark, texts: list[str]) -> list[str]:
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"] for r in drop_recurring_lines(rows).orderBy("doc_id").collect()]


def test_lines_with_words_of_their_own_stay(spark):
    names = ["Ada", "Bo", "Cy", "Di", "Ed", "Flo", "Gus", "Hal"]
    texts = [f"{name} won\nThe winner of the yearly chess tournament was {name} from {name}town again" for name in names]
    assert kept(spark, texts) == texts


def test_fields_that_recur_or_hold_numbers_go(spark):
    days = ["Monday", "Tuesday"]
    texts = [f"text {i} of its own kind {'abcdefghijkl'[i]}\nThis page was last changed by our editors on {days[i % 2]} at {i}:00" for i in range(12)]
    assert kept(spark, texts) == texts[:1] + [t.split("\n")[0] for t in texts[1:]]


def test_a_long_line_goes_from_its_second_document_on(spark):
    long, short = " ".join(f"w{chr(97 + i)}" for i in range(26)), "a short line that two documents have"
    texts = [f"{long}\n{short}", f"one\n{long}\n{short}", f"{long} more"]
    assert kept(spark, texts) == [texts[0], f"one\n{short}", texts[2]]
