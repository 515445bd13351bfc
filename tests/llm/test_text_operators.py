"""Small tests of the text-corpus helpers that need no Spark.  All texts are made up."""

import os
import random
import re
import zlib

import numpy as np

from revflow.llm.html_text import main_text
from revflow.llm.language_id import fit_models, gram_counts, letters
from revflow.llm.near_duplicates import Shingles, aligned_similarity, sketches
from revflow.llm.packing import WordEncoder, best_fit
from revflow.llm.personal_data import KINDS, find_spans, fit_field, luhn, pattern_spans
from revflow.llm.toxicity import fit_sentences


def plain_spans(text):
    """The patterns as they are usually written, without care for speed."""
    found = [(*m.span(), 0) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(*m.span(), 1) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for kind, pattern, least, most in ((2, r"[0-9]([ -]?[0-9])+", 12, 19), (3, r"\+[0-9][ ().0-9-]+[0-9]", 9, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or luhn(digits)):
                found.append((*m.span(), kind))
    return sorted(found, key=lambda s: (s[0], s[2]))


def test_patterns_match_their_plain_form():
    pick = random.Random(1)
    parts = ["@", ".", "-", "+", "1", "2", "255", "0", " ", "(", ")", "a", "é", "b.c", "4111111111111111", "_"]
    for _ in range(20_000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 25)))
        assert pattern_spans(text) == plain_spans(text), text


def test_field_adds_a_repeated_number_and_leaves_strangers():
    # Numbers and addresses made up for this test.
    train = [f"Call +1 (743) 555-{n:04d} now or +1 (743) 555-{n:04d}. Order 12345{n:04d} is late." for n in range(200)]
    text = "Call +1 (743) 555-3824. " + "word " * 60 + "Or dial 743-555-3824, not 212-555-9999."
    spans = find_spans(text, fit_field(train))
    assert [(text[a:b], KINDS[k]) for a, b, k in spans] == [("+1 (743) 555-3824", "phone"), ("743-555-3824", "phone")]
    assert find_spans("", fit_field([])) == []
    find_spans("1" * 300_000 + "@" * 1000, fit_field([]))  # linear in the text


def test_a_mention_reaches_every_repetition():
    # Numbers made up for this test.  Most bare numbers in the training texts are no phone numbers.
    gap = " word" * 12
    strays = lambda n: "".join(f" Ref 212-30{j}-{n:04d}{gap} ref 212-30{j}-{n:04d}.{gap}" for j in range(3))
    field = fit_field([f"Call +1 (743) 555-{n:04d} now or +1 (743) 555-{n:04d}.{strays(n)}" for n in range(200)])
    repeated = f"{gap} 743-555-3824" * 600
    assert [k for _, _, k in find_spans(f"Call +1 (743) 555-3824.{repeated}", field)] == [KINDS.index("phone")] * 601
    assert find_spans(f"Call us.{repeated}", field) == []


def test_field_finds_an_address_that_stands_alone():
    # Addresses and numbers made up for this test.
    field = fit_field([f"Write to user{n}@example.com or call +1 (743) 555-{n:04d}. Order 12345{n:04d} is late." for n in range(200)])
    text = "Fragen an info@müller.de, Auftrag 123459999."
    assert [(text[a:b], KINDS[k]) for a, b, k in find_spans(text, field)] == [("info@müller.de", "email")]


def test_best_fit_matches_a_plain_search():
    pick = random.Random(2)
    for _ in range(200):
        lengths = [pick.randint(1, 32) for _ in range(pick.randint(0, 40))]
        room = []
        for need in sorted(lengths, reverse=True):
            fits = [r for r in room if r >= need]
            room.remove(min(fits)) if fits else None
            room.append((min(fits) if fits else 32) - need)
        windows = best_fit(lengths, 32)
        assert sorted(i for w in windows for i in w) == list(range(len(lengths)))
        assert sorted(32 - sum(lengths[i] for i in w) for w in windows) == sorted(room)


def test_word_ids_are_the_tokenizers():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encode = WordEncoder(f.read())
    for text in ("", "The élan's 3.5% — Straße,\n don't!!! <|endoftext|> 北京 İstanbul a_b", "x" * 5000, "été   ΣΑΣ"):
        ids = encode.tokenizer.encode(text, add_special_tokens=False).ids
        assert zlib.crc32(encode(text)) == zlib.crc32(np.array(ids, "<u4").tobytes())


def test_near_copies_share_a_sketch_and_align():
    pick, shingles = random.Random(3), Shingles()
    words = [f"w{pick.randint(0, 5000)}" for _ in range(400)]
    for _ in range(50):
        copy = words[:]
        for _ in range(5):
            copy[pick.randrange(400)] = "changed"
        a, b = shingles(" ".join(words)), shingles(" ".join(copy))
        assert set(sketches(a)) & set(sketches(b))
        aligned, loose = aligned_similarity(a, b)
        assert aligned == loose >= 0.8
    swapped = shingles(" ".join(words[200:] + words[:200]))
    assert aligned_similarity(shingles(" ".join(words)), swapped)[0] < 0.8
    assert len(sketches(shingles(None))) == 0 and len(sketches(shingles("one"))) > 0


def test_language_models_sum_to_one_and_tell_languages_apart():
    import pandas as pd

    texts = {"aa": ["the cat sat on the mat and the dog ran"] * 3, "bb": ["le chat dort sur la table et le chien court"] * 3}
    counts = [pd.DataFrame({"lang": k, "gram": list(c), "n": list(c.values())}) for k, t in texts.items() if (c := gram_counts(pd.Series(t)))]
    models = fit_models(pd.concat(counts))
    assert np.allclose(np.exp(models.logp[0]).sum(axis=0) + np.exp(models.unseen), 1, atol=1e-4)
    entropy, _ = models.cross_entropy([letters("the dog sat"), letters("le chien dort"), letters("ЖЖЖ")])
    assert entropy[:2].argmin(axis=1).tolist() == [0, 1] and np.isfinite(entropy).all()


def test_toxic_sentence_is_found_from_document_labels():
    pick = random.Random(4)
    common = [f"word{k}" for k in range(50)]
    texts, toxic = [], []
    for k in range(400):  # "blarg" stands for an insult
        said = [" ".join(pick.choices(common, k=8)) for _ in range(6)]
        if k % 4 == 0:
            said[pick.randrange(6)] += " blarg"
        texts.append(". ".join(said))
        toxic.append(k % 4 == 0)
    model = fit_sentences(texts, np.array(toxic), np.ones(400))
    hazards = model.hazards("word1 word2. you blarg word3. word4")
    assert int(np.argmax(hazards)) == 1 and sum(hazards) > np.log(2) > sum(model.hazards("word1 word2. word3"))
    assert len(model.hazards("")) == 1


def test_article_is_kept_and_furniture_is_not():
    page = (
        "<body><header><h1>Site</h1></header><div class='cookie-notice'>We use cookies, please accept all of them.</div>"
        "<div class='post'><h2>Title &eacute;</h2><p>First paragraph of a <b>long</b>er text that runs on.</p>"
        "<div class=ad>Buy now</div><p>Ok.</p><p>Third one with 3 < 4 &amp; more.</p></div>"
        "<section id='comments'><p>I liked it a lot, really a good text.</p></section><footer>(c)</footer>"
    )
    assert main_text(page) == "Title é First paragraph of a longer text that runs on. Ok. Third one with 3 < 4 & more."
    assert main_text(None) == main_text("") == main_text("<nav>Menu</nav><script>x()</script>") == ""
    assert main_text("<article><p>Short.</p></article><p>Around it there is far more text, but not the article.</p>") == "Short."


def test_furniture_inside_an_article_costs_no_text():
    long, advert = "A long paragraph. " * 40, "<div class='ad'>Buy now</div>"
    body = f"<h1>Title</h1><div class='share'>Share this</div><p>{long}</p>{advert}<p>Short end.</p>"
    assert main_text(f"<nav>Menu</nav><article>{body}</article><p>{long}</p>") == f"Title {long.strip()} Short end."
    assert main_text(f"<div><p>{long}</p>{advert}<p>Short.</p>{advert}<p>{long}</p></div>") == f"{long}Short. {long.strip()}"


def test_article_keeps_its_header_and_headings():
    head = "<header class='entry-header'><h1 class='entry-title'>Title</h1></header>"
    body = "<h2 id='related-work'>Related work</h2><p>Text.</p><div class='related'>More posts</div>"
    assert main_text(f"<div class='site-header'>Site</div><article>{head}{body}</article>") == "Title Related work Text."


def test_text_surges_decide_between_marked_articles():
    long = "A long paragraph of the story. " * 30
    teasers = "".join(f"<article><h3>Teaser {k}</h3><p>Read on.</p></article>" for k in range(3))
    assert main_text(f"<body><article><h1>Story</h1><p>{long}</p><p>End.</p></article>{teasers}</body>") == f"Story {long}End."


def test_paragraphs_can_be_furniture_and_sections_can_have_telling_names():
    section = "<section class='market-share'><p>Its share grew.</p></section><div id='social-history'>A history.</div>"
    page = f"<article><p class='ad'>Buy<p>Text one.<p hidden>Secret</p><p>Text <b>two</b>.</p>{section}<div class='share-buttons'>Share</div></article>"
    assert main_text(page) == "Text one. Text two . Its share grew. A history.".replace("two .", "two.")
