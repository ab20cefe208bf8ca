import collections
import re
import textwrap

from chargebase.llm.line_quality import assess_lines, clean_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "".join(f"w{i} near x{i * 7} found y{i * 13} herons. " for i in range(20)).strip()


def brute(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = list(zip(words, words[1:], words[2:]))
    seen = collections.Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)), len(repeated),
    )


def odd_texts():
    return [
        None, "", " \n\t\n ", "one", "a b c", "a b c a b c", "a a a a a", "x\x0by\x0cz\r\nq",
        "naïve 漢字 😀 | #   word", PROSE, PROSE + "\n" + PROSE, "home | news | about | help\n" + PROSE,
        "spam " * 400, "line one.\nline one.\n\nline one.", "long" * 50_000, "\n".join(f"w{i}.." for i in range(3000)),
        "Please accept cookies to go on.\n" + PROSE,
        "\n".join("entry%d | menu%d | page%d |" % (i, i, i) for i in range(80)) + "\n" + PROSE,
    ]


def assessed(spark, texts):
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    return {r["doc_id"]: r["quality"] for r in assess_lines(df).collect()}


def test_counts_match_brute_force(spark):
    texts = odd_texts()
    for i, q in assessed(spark, texts).items():
        got = (q["n_words"], q["word_chars"], q["n_symbols"], q["n_dup_lines"], q["n_repeat_words"])
        assert got == brute(texts[i]), texts[i]


def test_prose_is_kept_and_menus_are_not(spark):
    texts = odd_texts()
    kept = {i for i, q in assessed(spark, texts).items() if q["kept"]}
    assert kept == {9, 11, 15, 16}


def test_bad_lines_leave_the_text(spark):
    texts = odd_texts()
    df = spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    out = {r.doc_id: r for r in clean_documents(df).collect()}
    assert out[11].text == texts[9] and out[11].n_chars == len(texts[9])
    assert out[16].text == texts[9]


def test_wrapped_prose_stays_whole(spark):
    sentences = [" ".join(f"heron{k} saw{i} river{k * i}" for i in range(12)) + "." for k in range(2, 6)]
    paragraph = " ".join(sentences)
    menu = " ".join(f"Page{i}" for i in range(14))
    wrapped = [textwrap.fill(paragraph, width) for width in (72, 80, 100)]
    texts = [*wrapped, wrapped[0] + "\n\n" + menu, paragraph + "\n" + menu + "\n" + paragraph.upper()]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    out = {r.doc_id: r.text for r in clean_documents(df).collect()}
    assert out == {0: texts[0], 1: texts[1], 2: texts[2], 3: texts[0], 4: paragraph + "\n" + paragraph.upper()}


def test_sentence_marks_of_other_scripts(spark):
    words = [" ".join(f"{w}{chr(97 + i)}{chr(97 + k)}" for i in range(20)) for k, w in enumerate(("नदी", "دریا", "แม่น้ำ", "river"))]
    q = assessed(spark, [words[0] + "।", words[1] + "۔", words[2], words[3]])
    assert [q[i]["n_bad_lines"] for i in range(4)] == [0, 0, 0, 1]


def test_empty_table(spark):
    assert clean_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_long_line_may_mention_boilerplate(spark):
    """One paragraph a line; a short line with the same phrase goes."""
    long = "The committee read the shop's privacy policy aloud, " + " ".join(f"then clause{i} for reader{i}" for i in range(20)) + ", so it went on."
    docs = spark.createDataFrame([(1, f"{long}\nPrivacy policy and imprint.")], "doc_id long, text string")
    assert [r.text for r in clean_documents(docs).collect()] == [long]
