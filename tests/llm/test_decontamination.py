import random

from millrace.llm.decontamination import contaminated
from tests.llm.rows import documents, odd_texts, sentence

QUESTION = "A shop sells 12 boxes of tea to Maria for 30 dollars and then 7 boxes of rice for 4 dollars each, so how much is paid"


def found(spark, texts, items, ids=None, **options):
    benchmark = documents(spark, items).withColumnRenamed("doc_id", "item_id")
    rows = contaminated(documents(spark, texts, ids), benchmark, **options).collect()
    return sorted((r["id"], r["item_id"]) for r in rows)


def test_exact_and_reparameterised_questions(spark):
    rng = random.Random(1)
    plain = lambda: sentence(rng, 60)
    other = QUESTION.replace("12", "45").replace("30", "81").replace("7", "3").replace("4 dollars", "9 euros").replace("Maria", "Ahmed")
    mixed = QUESTION.replace("boxes of tea", "bags of flour").replace("sells", "buys").replace("and then", "before").replace("so how", "but what")
    texts = odd_texts() + [plain(), f"{plain()} {QUESTION}? {plain()}", f"{plain()}\n{other}.", mixed, QUESTION[:45]]
    assert found(spark, texts, ["short one here", QUESTION, None, "", "12 13 14"]) == [(10, 1), (11, 1)]


def test_values_must_stand_for_each_other(spark):
    item = "add 5 to 5 and 5 to 5 and 5 to 5 until the sum of 5 and 5 is known"
    same, mixed = item.replace("5", "8"), item
    for value in range(10, 20):
        mixed = mixed.replace(" 5 ", f" {value} ", 1)
    assert found(spark, [same, mixed], [item]) == [(0, 0)]


def test_plain_words_do_not_hide_inconsistent_names(spark):
    item = "when Tom came to Paris he met the old baker and then Tom left Paris with the bread that he had bought there"
    same = item.replace("Tom", "Bob").replace("Paris", "Rome")
    mixed = same.replace("Bob left Rome", "Kim left Oslo")
    assert found(spark, [same, mixed], [item]) == [(0, 0)]


def test_short_items_of_values_need_their_exact_words(spark):
    item = "What is 12 + 15?"
    texts = ["It is late. This is 7 years old, and What is 9 said?", f"so: {item}", "Maria is 30"]
    assert found(spark, texts, [item]) == [(1, 0)]


def test_literal_copies_are_found_in_any_case(spark):
    names = "Maria Ahmed Wei Olga Juan Priya Kofi Ingrid Tomas Aiko"
    title = "The Long Road From Paris To Rome In 12 Days And 7 Nights"
    items = [names, title, QUESTION]
    texts = [f"before it {change(item)} and after" for item in items for change in (str, str.lower, str.upper)]
    texts += [" ".join(reversed(names.split())), "Another List Of Capital Words That Says Nothing At All Here"]
    assert found(spark, texts, items) == [(i, i // 3) for i in range(9)]


def test_short_items_repeated_rows_and_empty_tables(spark):
    item = "who wrote the little book"
    assert found(spark, [f"so {item} then"] * 3, [item, item], [4, 4, 9]) == [(4, 0), (4, 0), (4, 1), (4, 1), (9, 0), (9, 1)]
    assert found(spark, [], [item]) == []
    assert found(spark, [item], []) == []
