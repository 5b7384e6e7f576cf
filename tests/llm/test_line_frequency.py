import random
import re
from collections import Counter

from tests.llm.texts import corpus, frame, sentence
from tillroll.llm import line_frequency


def measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered), failed


def test_measures_match_a_plain_count(spark):
    long = sentence(random.Random(1), 300)
    rows = corpus() + [(100, long + "\n" + long[:900] + "\n" + long, "a"), (101, "x " * 500, "a"), (102, "a b c\na b c\n a b c\n#|<& $%*>", "b"), (103, " lead trail \n", "a")]
    got = line_frequency.quality_report(frame(spark, rows)).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in got} == {i: measured(t) for i, t, _ in rows}


def test_lines_of_many_documents_go_and_depleted_documents_with_them(spark):
    rng = random.Random(5)
    menu = "\n".join(sentence(rng, 12) for _ in range(3))
    rows = [(i, f"{menu.upper()}\n{sentence(rng, 60)}", "shop") for i in range(80)] + [(99, f"{menu}\nbuy now", "shop"), (100, f"{menu}\n{sentence(rng, 5)}", "other")]
    copied = f"{sentence(rng, 30)}\n{sentence(rng, 30)}"
    rows += [(200 + i, copied, "shop") for i in range(90)]
    docs = frame(spark, rows)
    kept = {r.doc_id: r.kept for r in line_frequency.quality_report(docs).collect()}
    assert all(kept[i] for i in range(80)) and not kept[99] and kept[100]
    assert all(kept[200 + i] for i in range(90))  # copies of one text aren't boilerplate
    left = {r.doc_id: r.text for r in line_frequency.good_documents(docs).collect()}
    assert left[0] == rows[0][1].split("\n")[-1] and left[100] == rows[81][1] and 99 not in left
    assert line_frequency.good_documents(docs.limit(0)).columns == docs.columns
