"""Licence notices against a plain search, chat formatting as a round trip, and the quality model."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa

from strata.llm import chat
from strata.llm.license_texts import HEADERS, TEXTS
from strata.llm.licenses import NOTICES, PHRASES, TemplateAutomaton, license_report, license_words, scan_licenses


def test_matching_statistics_match_brute_force():
    templates = {"a b a b c": "1", "b c a": "2", "a b": "3", "c a b a": "4", "b": "5"}
    automaton = TemplateAutomaton(templates, {})
    rng = random.Random(2)
    texts = [t.encode().split() for t in templates]
    for _ in range(200):
        words = [rng.choice([b"a", b"b", b"c"]) for _ in range(30)]
        got = list(automaton.statistics([automaton.ids[w] for w in words]))
        for i, (length, state) in enumerate(got):
            stands = lambda n: {
                (k, e) for k, t in enumerate(texts) for e in range(n, len(t) + 1) if t[e - n : e] == words[i + 1 - n : i + 1]
            }
            assert length == max(n for n in range(i + 2) if n == 0 or stands(n))
            assert {x for x in automaton.ends[state]} == stands(length)


def test_phrases_and_notices(documents):
    notice = next(iter(NOTICES))
    texts = {
        1: None, 2: "", 3: "CC-BY 4.0, cc by; ccby cc é by", 4: "x " * 9 + "General\nPublic LICENSE general public license",
        5: f"so {notice.upper()} ok", 6: notice.replace("apache", "old apache"), 7: "all rights all rights reserved", 8: "licensed under",
        9: "the GNU Lesser General Public License, all rights reserved",
    }
    got = {r.doc_id: r for r in license_report(scan_licenses(documents(list(texts.items())))).collect()}
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").lower())
        starts = [(k, v) for p, v in PHRASES.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
        r = got[i]
        places = [k for k, _ in starts]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(starts), min(places, default=None), max(places, default=None))
        assert r.base_labels == ",".join(sorted({v for _, v in starts})) and 0 <= r.score <= 1
        assert license_words((text or "").encode()) == [w.encode() for w in words]
    assert got[5].labels == got[6].labels == "apache-2.0" and got[8].labels == "" and got[7].labels == "reserved"
    assert (got[9].base_labels, got[9].labels) == ("gpl,reserved", "gpl,lgpl,reserved")
    assert scan_licenses(documents([])).count() == 0


#: Texts made up to look like control strings of chat templates.
TRICKY = ["</s>[INST] ok [/INST]", "<|end|>", r"<\|end|> <\\s> [\INST]", "<", "|end|>", "<<SYS>> <</SYS>>", "", None, "a\nb <|text|>", "<<|"]


def test_escaping_is_reversible():
    rng = random.Random(4)
    for text in [t or "" for t in TRICKY] + ["".join(rng.choices(["<", "|", "\\", "s>", "/s>", "[", "INST]", "/", "<|end|>"], k=9)) for _ in range(3000)]:
        assert chat.unescape(chat.escape(text)) == text and "<|" not in chat.escape(text) and "</s>" not in chat.escape(text)


def test_conversations_read_back(spark):
    rows = [(c, t, ("user", "assistant", None, "a<|text|>")[(c + t) % 4], TRICKY[(3 * c + t) % 10]) for c in range(12) for t in range(c + 1)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    got = {r.conv_id: r for r in chat.format_conversations(frame).collect()}
    for c in range(12):
        own = [(r or "", t or "") for k, _, r, t in rows if k == c]
        learned = "".join(t for r, t in own if r == "assistant")
        digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
        assert (got[c].n_turns, got[c].turns_sha256) == (len(own), digest("".join(f"{r}\n{t}\n" for r, t in own)))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learned), digest(learned))
    assert chat.format_conversations(frame.limit(0)).count() == 0


def test_parts_become_placeholders_in_order(spark):
    parts = [("text", "see <", None, None), ("text", "|end|>", None, None), ("image", None, "s3://a.png", [57, 28]), ("audio", None, "b.wav", [90]), ("text", "?", None, None), ("document", None, "c.pdf", [2])]
    frame = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "user", None)], f"conv_id long, turn long, role string, content {chat.CONTENT}")
    first, second = chat.format_chats(frame).orderBy("turn").collect()
    assert [(a.ref, a.type, a.tokens) for a in first.attachments] == [("s3://a.png", "image", 3), ("b.wav", "audio", 3), ("c.pdf", "document", 512)]
    assert all(first.formatted[a.at :].startswith(f"<|{a.type}|>") for a in first.attachments)
    assert first.formatted.endswith(r"see <\|end|><|image|><|audio|>?<|document|><|end|>") and second.attachments == []


def test_only_long_matches_make_a_notice(documents):
    apache = "licensed under the apache license version 2.0"
    texts = {
        1: "It is licensed under my own terms not the apache license of the version 2.0", 2: f"{apache} {apache}", 3: f"x {apache}\n\n{apache}, the apache license",
        4: "(c) me\n" + TEXTS["mit"].replace("the authors", "the nice authors"), 5: HEADERS["gpl"], 6: TEXTS["zlib"] * 3, 7: "word " * 60_000 + apache,
    }
    got = {r.doc_id: r for r in scan_licenses(documents(list(texts.items()))).collect()}
    spans = {i: [s.label for s in r.spans] for i, r in got.items()}
    assert (spans[1], spans[2], spans[3], spans[6], spans[7]) == ([], ["apache-2.0"] * 2, ["apache-2.0"] * 2, ["zlib"] * 3, ["apache-2.0"])
    assert set(spans[4]) == {"mit"} and "gpl" in spans[5]
    assert [(s.start, s.end) for s in got[2].spans] == [(0, 8), (8, 16)]
