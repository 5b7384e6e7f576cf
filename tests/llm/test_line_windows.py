from tests.llm.texts import corpus, frame
from tillroll.llm import line_windows


def cleaned(rows):
    """Read the corpus in order and strike every line of a three-line window that was seen before."""
    seen, out = set(), {}
    for i, text, _ in sorted(rows, key=lambda r: r[0]):
        lines = (text or "").split("\n")
        struck = set()
        for k in range(len(lines) - 2):
            window = tuple(x.strip(" \t\n\x0b\x0c\r") for x in lines[k:k + 3])
            if any(window):
                struck |= {k, k + 1, k + 2} if window in seen else set()
                seen.add(window)
        out[i] = text if not struck else "\n".join(x for k, x in enumerate(lines) if k not in struck)
    return out


def test_later_windows_go_wherever_they_first_stood(spark):
    rows = corpus() + [(100, "a\nb\nc\nd\ne", "a"), (101, "x\nb\nc\nd\ny", "b"), (102, "s\n" * 6 + "t", "a"), (103, "b\nc", None), (104, "\n\n\n\nq", "a"), (105, "\n\n\nr", "a"), (106, "c\n\nd\nz", "a"), (107, "c\n\nd", "a")]
    got = {r.doc_id: r for r in line_windows.line_report(frame(spark, rows)).collect()}
    assert {i: r.text for i, r in got.items()} == cleaned(rows)
    assert got[101].n_removed == 3 and got[101].n_lines == 5 and got[107].text == ""


def test_emptied_documents_go_and_null_ids_stay(spark):
    docs = frame(spark, [(1, "a\nb\nc", "a"), (2, "a\nb\nc", "a"), (3, None, "a"), (None, "k\nl\nm", "a"), (None, "n", "a"), (1, "a\nb\nc", "a")])
    out = line_windows.unrepeated_documents(docs)
    assert out.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in out.collect()) == [(0, "k\nl\nm"), (0, "n"), (1, "a\nb\nc"), (1, "a\nb\nc"), (3, "")]
    assert line_windows.line_report(docs.limit(0)).count() == 0
