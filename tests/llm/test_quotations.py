"""All messages here are made up for the tests."""

from chargebase.llm.quotations import link_quotations, paragraphs

KIND = "message_id long, channel string, sent long, text string, position int"


def test_levels_and_attributions():
    text = "Hi\n\nOn Monday Ann wrote:\n> yes\n> of course\n>\n> > why?\n>> really\nmy answer"
    assert paragraphs(text) == [(0, "Hi"), (1, "yes\nof course"), (2, "why?\nreally"), (0, "my answer")]
    assert paragraphs("") == [] and paragraphs(">\n> \n") == []


def test_replies_join_their_conversation(spark):
    rows = [
        (1, "a", 1, "How do the gates open?", 0),
        (2, "a", 2, "Ann wrote:\n> How do the\n> gates open?\n\nWith a key.", 0),
        (3, "a", 3, "> > How do the gates open?\n>\n> with a KEY.\n\nThanks!", 0),
        (4, "a", 4, "> > How do the gates open?\n>\n> never seen\n\nTry again.", 0),
        (5, "b", 5, "> With a key.\n\nOther channel.", 0),
        (6, "a", 6, "How do the gates open?", 0),
        (7, "a", 7, "> How do the gates open?\n\nAsked twice.", 0),
        (8, "a", 8, None, 0), (9, None, 9, "> With a key.", 0), (10, "a", None, "> With a key.", 0), (8, "a", 8, None, 0),
    ]
    out = {r.message_id: r for r in link_quotations(spark.createDataFrame(rows, KIND)).collect()}
    assert {i: r.parent_id for i, r in out.items() if r.parent_id} == {2: 1, 3: 2, 4: 1, 7: 6}
    assert [(i, out[i].conversation_id, out[i].position, out[i].depth) for i in (1, 2, 3, 4, 6, 7)] == [
        (1, 1, 0, 0), (2, 1, 1, 1), (3, 1, 2, 2), (4, 1, 3, 1), (6, 6, 0, 0), (7, 6, 1, 1),
    ]
    assert out[3].text == "Thanks!" and out[2].text == "With a key." and out[8].text == "" and len(out) == 10


def test_trimmed_quotes_find_their_message(spark):
    rows = [
        (1, "a", 1, "The north gate is shut today. Use the south gate until noon. Thanks a lot!", 0),
        (2, "a", 2, "Rain is on its way. Thanks a lot!", 0),
        (3, "a", 3, "> Use the south gate\n> until noon.\n\nAnd after that?", 0),
        (4, "a", 4, "> The north gate is shut today. [...] Thanks a lot!\n\nWhy is it?", 0),
        (5, "a", 5, "> Use the west gate until noon.\n\nNobody wrote that.", 0),
        (6, "a", 6, "北門は今日閉まっています。南門は正午まで使えます。", 0),
        (7, "a", 7, "> 南門は正午まで使えます。\n\nその後は?", 0),
    ]
    out = {r.message_id: r.parent_id for r in link_quotations(spark.createDataFrame(rows, KIND)).collect()}
    assert out == {1: None, 2: None, 3: 1, 4: 1, 5: None, 6: None, 7: 6}


def test_long_threads(spark):
    rows = [(i, "a", i, f"> point {i - 1}\n\npoint {i}" if i else "point 0", 0) for i in range(200)]
    out = link_quotations(spark.createDataFrame(rows, KIND)).collect()
    assert {(r.message_id, r.conversation_id, r.position, r.depth) for r in out} == {(i, 0, i, i) for i in range(200)}


def test_empty_table(spark):
    assert link_quotations(spark.createDataFrame([], KIND)).count() == 0
