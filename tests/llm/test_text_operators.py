"""Operators that judge each text by itself.  All texts, credentials and addresses are made up."""

from __future__ import annotations

import base64
import hashlib
import json
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pvsignals.llm import byte_pairs, languages, main_text, packing, personal_data, secrets, spans
from pvsignals.llm.word_pieces import TextEncoder, split_text

FOLDER = os.environ["TOKENIZER_DIR"]
CHARS = "aab  th er's 'll\n\t\r\x1c\x85\xa0 12²½Ⅷ_-,.éß日本語ñ🙂‍​　ABC'<|>"
DOCS = "doc_id long, text string, n_tokens string, spans string, row string"


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(f"{FOLDER}/byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("test", pat_str=packing.PATTERN, mergeable_ranks=ranks, special_tokens={})


def odd_docs(spark, *texts):
    """Rows with null, empty and repeated texts and columns whose names the operators use."""
    rows = [(k, text, "x", "y", "z") for k, text in enumerate(texts)] + [(90, None, "x", None, "z"), (91, "", "x", "y", "z")]
    return spark.createDataFrame([*rows, rows[0]], DOCS)


def test_encoding_equals_merging(ranks, reference):
    random.seed(3)
    encoder = TextEncoder(byte_pairs.PrefixEncoder(ranks).pack_pieces, capacity=500)
    for _ in range(300):
        texts = ["".join(random.choices(CHARS, k=random.randint(0, 30))) for _ in range(10)]
        for text, packed in zip(texts, encoder.encode(texts)):
            assert np.frombuffer(packed, "<u4").tolist() == reference.encode_ordinary(text)
            assert "".join(split_text(text)) == text


def test_edits_keep_the_encoding(ranks, reference):
    random.seed(4)
    encoder = byte_pairs.PrefixEncoder(ranks)
    for _ in range(500):
        text = byte_pairs.TextEncoding(encoder, "".join(random.choices(CHARS, k=12)))
        for _ in range(4):
            start = random.randint(0, len(text.text))
            text.replace(start, min(len(text.text), start + random.randint(0, 3)), "".join(random.choices(CHARS, k=random.randint(0, 4))))
            text.append(random.choice(CHARS))
            assert text.ids() == reference.encode_ordinary(text.text)


def test_token_digests(spark, ranks, reference):
    docs = odd_docs(spark, "the theatre's  end", "x" * 5000)
    rows = byte_pairs.token_digests(docs, ranks).collect()
    assert sorted(row["doc_id"] for row in rows) == [0, 0, 1, 90, 91]
    for row in rows:
        text = {0: "the theatre's  end", 1: "x" * 5000}.get(row["doc_id"], "")
        ids = ",".join(map(str, reference.encode_ordinary(text)))
        assert row["ids_sha256"] == hashlib.sha256(ids.encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert byte_pairs.token_digests(docs.limit(0), ranks).count() == 0


def test_packing_places_every_token_once(spark):
    vocabulary = packing.read_vocabulary(f"{FOLDER}/byte_bpe_50k.json")
    random.seed(5)
    texts = [" ".join(random.choices(["near", "theatre", "of", "12", "ééé"], k=random.choice([1, 30, 400, 2500]))) for _ in range(60)]
    docs = odd_docs(spark, *texts, "<|endoftext|>").coalesce(1)
    rows = packing.pack_documents(docs, vocabulary, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True
    pieces, sequences = {}, {}
    for row in rows:
        pieces.setdefault(row["doc_id"], []).append((row["start"], row["ids"]))
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"], row["context"]))
    for k, text in enumerate([*texts, "<|endoftext|>"]):
        ids = [part for _, found in sorted(pieces[k]) for part in found]
        wanted = tokenizer.encode(text, add_special_tokens=False).ids + [0]
        assert ids == wanted if k else len(ids) == 2 * len(wanted)
    assert pieces[90] == pieces[91] == [(0, [0])]
    open_ones = 0
    for parts in sequences.values():
        end = 0
        for offset, length, _ in sorted(parts):
            assert offset == end
            end += length
        open_ones += end != parts[0][2]
    assert open_ones <= 1
    assert packing.pack_documents(docs.limit(0), vocabulary).count() == 0


def test_packed_pieces_leave_in_small_batches():
    packer = packing._Packer((4, 8), 16, 0)
    for doc_id in range(700):
        packer.add(None if doc_id < 600 else doc_id, np.arange(8, dtype="<u4"))
    batches = list(packing._batches(packer.rows(), ["doc_id", *(part.split()[0] for part in packing.COLUMNS.split(", ")), "ids"], pa.int64()))
    assert max(len(batch) for batch in batches) <= packing.BATCH_PIECES and len({batch.schema for batch in batches}) == 1
    rows = [row for batch in batches for row in batch.to_pylist()]
    assert [row["sequence_id"] for row in rows] == list(range(700))
    assert all(row["ids"] == list(range(8)) for row in rows)


WORDS = {"en": "the with and that this from have river stone", "de": "der und nicht auch über fluss stein machen"}


def test_languages_of_held_out_texts(spark):
    random.seed(6)
    rows = [(k, " ".join(random.choices(WORDS[lang].split(), k=8)), lang) for k in range(200) for lang in [random.choice("ed") + "x"]
            for lang in ["en" if lang == "ex" else "de"]]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 -- 3", "en"), (902, "the", None)], "doc_id long, text string, lang string")
    learnt = languages.learn_languages(docs.where("doc_id < 100"))
    found = {row["doc_id"]: row for row in languages.identify_languages(docs, learnt).collect()}
    assert all(found[k]["lang_pred"] == lang for k, _, lang in rows if k >= 100)
    assert found[900]["lang_pred"] == found[901]["lang_pred"] == "und" and found[902]["lang_pred"] == "en"
    assert all(0 <= row["score"] <= 1 for row in found.values())
    kept = languages.keep_identified(docs)
    assert kept.columns == docs.columns and {row["doc_id"] for row in kept.collect()} == set(range(200)) | {902}
    assert languages.keep_identified(docs.withColumn("lang", F.lit(None).cast("string"))).count() == docs.count()


def test_languages_of_very_short_texts(spark):
    learnt = languages.learn_languages(spark.createDataFrame([(1, WORDS["en"], "en")], "doc_id long, text string, lang string"))
    for text, wanted in ((None, "und"), ("", "und"), ("-", "und"), ("t", "en")):
        row, = languages.identify_languages(spark.createDataFrame([(1, text)], "doc_id long, text string"), learnt).collect()
        assert row["lang_pred"] == wanted
    # n-grams of the next text don't count for an empty one before it
    assert languages.judge(["", "the river"], learnt)[0] == ("und", 0.0)


def test_strict_personal_data():
    text = "und.34@mail.example.com\n1.2.3.4.5 300.1.1.1\n4111 1111-1111 1111\n+1 (017) 555-7713\n4111111111111112 a@b@c.d"
    found = [(kind, text[start:end]) for kind, start, end in personal_data.strict_spans(text)]
    assert found == [("email", "und.34@mail.example.com"), ("ip", "1.2.3.4"), ("card", "4111 1111-1111 1111"),
                     ("phone", "+1 (017) 555-7713"), ("email", "b@c.d")]
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    random.seed(7)
    for _ in range(2000):
        text = "".join(random.choices("ab1@@.-% ", k=20))
        assert [span[1:] for span in personal_data._emails(text)] == [match.span() for match in pattern.finditer(text)]


def test_address_parts_with_thousands_of_zeros():
    text = "0" * 5000 + "1.2.3.255 1.2.3.256"
    assert [tuple(span) for span in personal_data.strict_spans(text) if span.kind == "ip"] == [("ip", 0, 5009)]


def test_tagger_finds_spans_across_windows_and_masks_them(spark):
    random.seed(8)

    def text():
        filler = " ".join(random.choices("low sand moor 7 fen v2.0 hill".split(), k=random.randint(3, 40)))
        ip = ".".join(str(random.randint(1, 255)) for _ in range(4))
        return f"{filler} {random.choice(['jo', 'al.b'])}{random.randint(1, 99)}@mail.example.com {filler} {ip} end"

    docs = odd_docs(spark, *(text() for _ in range(250)))
    tagger = personal_data.train_tagger(docs, steps=150)
    texts = [text() for _ in range(60)]
    seen = personal_data.tagged_spans(tagger, texts)
    wanted = [(k, span[1:]) for k, one in enumerate(texts) for span in personal_data.strict_spans(one)]
    found = {(k, span[1:]) for k, spans in enumerate(seen) for span in spans}
    assert sum(span in found for span in wanted) >= 0.8 * len(wanted)
    masked = personal_data.mask_personal_data(docs, tagger)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    assert masked.where("text like '%@%'").count() == 0 and masked.where("text is null").count() == 1
    assert personal_data.train_tagger(docs.limit(0)) is None
    assert personal_data.find_personal_data(docs.limit(0)).count() == 0


def encoded(content: bytes, tag: int) -> bytes:
    return bytes([tag, len(content)]) + content if len(content) < 128 else bytes([tag, 0x81, len(content)]) + content


def test_secrets_are_confirmed_by_structure(spark):
    # a made-up key of the usual shape: version, octets and a curve's name
    key = encoded(encoded(b"\1", 2) + encoded(bytes(range(32)), 4) + encoded(encoded(b"\x2a\x86\x48", 6), 0xA0), 0x30)
    parts = [base64.urlsafe_b64encode(json.dumps(part).encode()).decode().rstrip("=")
             for part in ({"alg": "none", "typ": "JWT"}, {"sub": "made-up"})]
    token, run = ".".join([*parts, "c2lnbmVk"]), base64.b64encode(key).decode()
    text = f'see {run} or {token} with Token = "abc-123" AKIA{"A" * 16} {"0f" * 12} but not {run[:-8]}AAAAAAA='
    docs = odd_docs(spark, text)
    row = secrets.find_secrets(docs).where("doc_id = 0").first()
    kinds = [span.split(":")[0] for span in row["spans"].split(",")]
    assert kinds == ["key", "signed_token", "assign", "access", "hex"]
    assert (row["n_assign"], row["n_access"], row["n_hex"]) == (1, 1, 1)
    assert secrets.find_secrets(docs).where("doc_id in (90, 91) and spans = ''").count() == 2
    assert not secrets.is_private_key(key + b"\0") and not secrets.is_private_key(b"")


def test_encoded_keys_end_where_their_length_says():
    for size in (30, 31, 32):
        # made-up keys whose base64 has two, one and no signs of padding
        key = encoded(encoded(b"\1", 2) + encoded(bytes(range(size)), 4), 0x30)
        run = base64.b64encode(key).decode()
        lines = f"{run[:44]}\n{run[44:]}"
        for text in (f"-----BEGIN EC PRIVATE KEY-----\n{lines}\n-----END EC PRIVATE KEY-----", f"use {lines}\nthanks\nall"):
            (kind, start, end), = secrets.confirmed_secrets(text)
            assert kind == "key" and text[start:end].rstrip("=") == lines.rstrip("=")
    nested = base64.b64encode(b"[" * 9000).decode()
    assert secrets.confirmed_secrets(f"{nested}.W10.x") == []


def test_main_text_in_marked_wrappers():
    text = "<p>The first part, long enough to count.</p><p>The second part, as long as that.</p>"
    wanted = "The first part, long enough to count. The second part, as long as that."
    side = '<div class="sidebar"><p>Other things, here.</p></div>'
    talk = f'<section id="comments"><article><p>{"A reader, who writes. " * 20}</p></article></section>'
    for inner in (f"<article>{text}</article>", f"<main>{text}</main>", f"<div>{text}</div>"):
        for wrapper in ('<div class="content has-sidebar">', '<div id="page" class="right-sidebar">', '<div class="single comments-open">', "<div>"):
            for page in (f"{wrapper}{inner}{side}{talk}</div>", f"{side}{wrapper}{inner}</div>{talk}",
                         f'<div class="with-menu">{wrapper}{inner}</div>{side}</div>'):
                assert main_text.main_text(f"<body>{page}<footer>all</footer></body>") == wanted


def test_main_text_of_wrapped_sections():
    for count in (2, 3, 9):
        parts = [f"Part {k} tells, at some length, what comes next. " * (1 if k == 1 else 6) for k in range(count)]
        rows = "".join(f'<div class="row"><div class="col"><p>{part}</p><p>{part}</p></div></div>' for part in parts)
        wanted = " ".join(" ".join([part, part]) for part in map(str.strip, parts))
        for page in (f"<main>{rows}</main>", f"<article>{rows}</article>", f"<div>{rows}</div>", rows):
            links = '<div><ul><li><a href="/x">Some other page</a></li></ul></div>'
            assert main_text.main_text(f"<body><nav>menu</nav>{page}</body>") == wanted
            if count == 2:
                assert main_text.main_text(f"<body>{links}{page}</body>") == wanted


def test_keys_in_indented_and_escaped_lines():
    # made-up keys: a sequence with octets, and the open format with its named parts
    parts = [b"none", b"none", b"", b"p" * 51, b"s" * 90]
    sized = [len(part).to_bytes(4, "big") + part for part in parts]
    for key in (encoded(encoded(b"\1", 2) + encoded(bytes(range(100)), 4), 0x30),
                secrets.OPEN_KEY + b"".join(sized[:3]) + b"\0\0\0\1" + b"".join(sized[3:])):
        run = base64.b64encode(key).decode()
        for line_break in ("\n", "\r\n", "\n    ", "\n\t", "\\n", "\\r\\n"):
            lines = line_break.join(run[k:k + 64] for k in range(0, len(run), 64))
            for after in ("-----END PRIVATE KEY-----", "thanks", "to all"):
                text = f"key: -----BEGIN PRIVATE KEY-----{line_break}{lines}{line_break}{after}"
                (kind, start, end), = secrets.confirmed_secrets(text)
                assert kind == "key" and text[start:end].rstrip("=") == lines.rstrip("=")


def test_main_text_of_a_page(spark):
    page = """<html><head><title>no</title><script>var a="</p>";</script></head><body><nav><a href="/x">Menu</a></nav>
    <div class="ad">Buy, now, this</div><article><h1>Title &amp; more</h1><p><b>First</b>, long
    paragraph<br>with a <a href="#">link</a>.<p>Second &eacute;.</p><form>mail</form></article>
    <section id="comments"><p>A reader, who writes, a lot, of things.</p></section><footer>&copy; all</footer>"""
    pages = spark.createDataFrame([(1, "u", page, "t"), (2, None, None, "t"), (3, "u", "<nav>only</nav>", "t"), (4, "u", "<p>cut <b", "t")],
                                  "page_id long, url string, html string, text string")
    found = {row["page_id"]: (row["text"], row["n_chars"]) for row in main_text.extract_main_text(pages).collect()}
    wanted = "Title & more First, long paragraph with a link. Second é."
    assert found == {1: (wanted, len(wanted)), 2: ("", 0), 3: ("", 0), 4: ("cut <b", 6)}


def test_apostrophes_and_images_in_pages():
    page = "<article><p data-x=don't>One, it's said.</p><p>Two wa<img src=x>ter<!-- no --> me<script>x</script>lon.</p><p title=\"a>b\" data-y='c>d'>Three<br>four.</p></article>"
    assert main_text.main_text(page) == "One, it's said. Two water melon. Three four."
    assert main_text.main_text("<p><a href=/x?a=\"b>One</a> and two</p>") == "One and two"


def test_deeply_nested_pages_take_time_in_proportion():
    def seconds(depth):
        start = time.perf_counter()
        assert main_text.main_text("<div>" * depth + "<p>Deep text, far down.</p>" * depth) .count("Deep") == depth
        return time.perf_counter() - start

    seconds(100)
    assert seconds(8000) < 12 * seconds(2000) + 1


def test_tagged_places_apart_from_strict_ones():
    draw = random.Random(3)
    for _ in range(300):
        given = [[spans.Span("x", start, start + draw.randint(1, 9)) for start in sorted(draw.choices(range(60), k=draw.randint(0, 6)))] for _ in "ab"]
        assert spans.apart_from(*given) == [span for span in given[0] if not spans.overlaps(span, given[1])]


def test_more_languages_than_a_mask_has_bits(spark):
    draw = random.Random(2)
    letters = {f"l{k:02}": draw.sample("abcdefghijklmnopqrstuvwxyz", 6) for k in range(70)}
    rows = [(n, " ".join("".join(draw.choices(own, k=5)) for _ in range(40)), lang) for lang, own in letters.items() for n in range(4)]
    learnt = languages.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found = languages.judge([text for _, text, _ in rows], learnt)
    assert len(learnt.languages) == 70 and [lang for lang, _ in found] == [lang for _, _, lang in rows]


def test_strict_patterns_equal_plain_ones():
    """The written forms of addresses, cards, phones and credentials against their plain patterns."""
    def plain(pattern, text, fits):
        return [match.span() for match in re.finditer(pattern, text) if fits(match)]

    def digits(match):
        return re.sub("[^0-9]", "", match[0])

    personal = {"ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
                "card": (r"[0-9]([ -]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and personal_data.passes_luhn(digits(m))),
                "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    draw = random.Random(11)
    for _ in range(4000):
        text = "".join(draw.choices(["0", "1", "25", "255", "4111", "1111", ".", " ", "-", "+", "(", "a"], k=18))
        strict = personal_data.strict_spans(text)
        for kind, (pattern, fits) in personal.items():
            assert [span[1:] for span in strict if span.kind == kind] == plain(pattern, text, fits)
