"""Text operators on plain Python values. All texts, identifiers and credentials here are made up for the tests."""

import os
import random
import re
import tracemalloc

import numpy as np
import pytest
import zstandard

from reelwork.llm import benchmark_leaks, compression_rules, personal_data, secret_scan, weighted_sampling
from reelwork.llm.gated_network import Network
from reelwork.llm.pieces import MODEL_FILE, Encoder, PieceModel
from reelwork.llm.toxicity import WINDOW, read_words, windows

ODD_TEXTS = ["", " ", "   a", "a   ", "\n\n", "a\tb", "<s>", "<0x41>", "a" * 300, "你好世界", "🎉🎉 ok", " " * 37 + "x", "x" + " " * 100, "a  b   c", "é\r\n", "\x00 z"]


@pytest.fixture(scope="module")
def tokenizer() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def test_pieces_equal_those_of_the_merging_library(tokenizer):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=tokenizer)
    choose = random.Random(1)
    texts = ODD_TEXTS + ["".join(choose.choice(" aabetin.,\n éñ0Ж") for _ in range(choose.randint(1, 60))) for _ in range(500)]
    encoder = Encoder(PieceModel(tokenizer))
    ids, offsets = encoder.encode(texts)
    found = [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])]
    assert found == [library.encode(t) for t in texts]
    assert [encoder.model.decode(x) for x in found] == texts


def test_repeated_words_and_lines():
    assert compression_rules.repeated_words(b"a b c a b c x".split()) == 6
    assert compression_rules.repeated_words(b"a a a a".split()) == 4
    assert compression_rules.duplicate_lines(b"a\n\na\n \n a\na") == 2
    assert not compression_rules.in_band(5000, 50) and not compression_rules.in_band(5000, 4990) and compression_rules.in_band(5000, 2300)


def test_plain_addresses_as_by_pattern():
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    choose = random.Random(3)
    for _ in range(2000):
        text = "".join(choose.choice("ab.@-1 ") for _ in range(30))
        assert personal_data.emails(text) == [("email", *m.span()) for m in pattern.finditer(text)]


@pytest.mark.parametrize(
    "text, kind, found",
    [
        ("write jane.doe [at] mail dot example dot com now", "email", "jane.doe [at] mail dot example dot com"),
        ("а@х.com", "email", "а@х.com"),
        ("jo​hn@example.com", "email", "jo​hn@example.com"),
        ("plus four four two zero seven nine four six zero nine five eight", "phone", "plus four four two zero seven nine four six zero nine five eight"),
        ("10 dot 0 dot 0 dot 7", "ip", "10 dot 0 dot 0 dot 7"),
    ],
)
def test_disguises_are_found_at_their_source(text, kind, found):
    plain, further = personal_data.finder()(text)
    assert [(k, text[a:b]) for k, a, b in plain + further if k == kind][-1] == (kind, found)


def test_quick_test_loses_no_disguise():
    choose = random.Random(5)
    # made-up pieces of numbers and addresses
    pieces = ["+1", "555", "4567", "10", "one", "Two", "three", "four", "plus", "at", "dot", "(dot)", "@", "jo.d", "x-y.org", "mail", "2O1", "l", ".", ")", "-", "été"]
    table = personal_data.look_alikes()
    changed = 0
    for _ in range(20_000):
        text = "".join(choose.choice(pieces) + choose.choice(["", " ", " ", " ", "  "]) for _ in range(choose.randint(2, 9)))
        if personal_data.rewrite(text, text)[0] != text:
            changed += 1
            assert personal_data.may_hide(text), text
    assert changed > 1000
    assert personal_data.disguised_spans("+1 555 one two ſix 4567", table) == [("phone", 0, 23)]
    text = "call +1 555 one two three 4567 now"
    assert [text[a:b] for _, a, b in personal_data.disguised_spans(text, table)] == ["+1 555 one two three 4567"]


def test_plain_words_are_no_disguise():
    find = personal_data.finder()
    for text in ("meet at noon. dot dot dot", "look at example.com", "one two three four and five", "he was at the. Then"):
        assert find(text) == ([], [])


def test_weak_credential_parts_need_company():
    key = "hR7kQ2mZ9xW4tB6vN1pL"
    assert secret_scan.find(f"a string {key} alone") == ([], [])
    assert secret_scan.find("user: morgan.lee writes") == ([], [])
    text = f"user: morgan.lee\nkey is {key}"
    assert sorted(k for k, _, _ in secret_scan.find(text)[1]) == ["id", "key"]
    assert secret_scan.find(f"user: morgan.lee\n\nkey is {key}")[1] == []
    assert [k for k, _, _ in secret_scan.find("Password = 'abc123xyz'")[0]] == ["assign"]


def test_credential_parts_are_linked_in_a_long_block():
    # a made-up configuration with a made-up key
    text = "user: morgan.lee\n" + "colour = blue\n" * 60 + "key is hR7kQ2mZ9xW4tB6vN1pL"
    assert sorted(k for k, _, _ in secret_scan.find(text)[1]) == ["id", "key"]


def test_leaks_within_the_edits_and_no_further():
    item = "the quick brown fox jumps over the lazy dog while seven wizards brew potent ale"
    items = benchmark_leaks.Items.of([5, 6], [item, "short"])
    changed = item.replace("quick", "quack").upper()
    texts = ["", "nothing here", f"before {item} after", f"x {changed}!! y", item[:40] + " other words follow here instead"]
    found = benchmark_leaks.find_leaks(items, texts)
    assert [sorted(x) for x in found] == [[], [], [5], [5], []]
    start, end = found[2][5]
    assert texts[2][start:end] == item


def test_leaks_of_a_part_of_a_long_item():
    choose = random.Random(7)
    item = " ".join("".join(choose.choice("abdeilnorst") for _ in range(choose.randint(2, 9))) for _ in range(60))
    items = benchmark_leaks.Items.of([5], [item])
    enough = benchmark_leaks.PART + benchmark_leaks.STEP
    for start in range(0, len(item) - enough, 7):
        text = f"other words {item[start : start + enough]} and more"
        assert [*benchmark_leaks.find_leaks(items, [text])[0]] == [5]
    assert benchmark_leaks.find_leaks(items, [item[:60], f"before {item} after"]) == [{}, {5: (7, 7 + len(item))}]


def test_samples_agree_as_often_as_texts_are_similar():
    choose = random.Random(2)
    words = [f"w{choose.randint(0, 99999)}" for _ in range(3000)]
    changed = [w if choose.random() > 0.03 else "changed" for w in words]
    found, repeats, offsets = weighted_sampling.shingles([" ".join(words), " ".join(changed)])
    weight = weighted_sampling.weights(found, repeats, np.ones(1 << weighted_sampling.COUNTER_BITS, np.int64))
    a, b = ((found[lo:hi], weight[lo:hi]) for lo, hi in zip(offsets, offsets[1:]))
    drawn = weighted_sampling.Sampler().samples(found, weight, offsets)
    assert abs((drawn[:, 0] == drawn[:, 1]).mean() - weighted_sampling.similarity(a, b)) < 0.2


def test_network_gradients():
    network = Network(1)
    network.p = {name: value.astype(np.float64) for name, value in network.p.items()}
    words, number, offsets, _ = read_words(["one two three four", "five six seven eight"])
    gates = network.inputs(words)[number.reshape(2, 4).T]
    real = np.ones((4, 2), bool)
    slope = np.array([1.0, -0.5])
    grad, d_gates = network.backward(slope, network.forward(gates, real)[1])
    for name in ("state0", "state1", "attend", "weigh", "out"):
        at = (0,) * network.p[name].ndim
        network.p[name][at] += 1e-4
        up = network.forward(gates, real)[0] @ slope
        network.p[name][at] -= 2e-4
        down = network.forward(gates, real)[0] @ slope
        network.p[name][at] += 1e-4
        assert np.isclose((up - down) / 2e-4, grad[name][at], rtol=1e-2, atol=1e-6)


def test_a_passage_of_half_a_window_is_whole_in_one():
    start, end, _ = windows(np.array([0, 300]))
    for at in range(300 - WINDOW // 2 + 1):
        assert ((start <= at) & (at + WINDOW // 2 <= end)).any()


def test_windows_cover_all_words():
    start, end, owner = windows(np.array([0, 0, 5, 105]))
    assert owner.tolist()[0] == 1 and end.max() == 105
    covered = np.zeros(105, bool)
    for a, b in zip(start, end):
        covered[a:b] = True
    assert covered.all()


def test_repetitive_and_random_texts_fall_outside_the_bands():
    choose, packer = random.Random(5), zstandard.ZstdCompressor(level=3)
    kept = compression_rules.FIELDS.index(next(f for f in compression_rules.FIELDS if f.name == "kept"))

    def letters(known: str, count: int) -> list[str]:
        return ["".join(choose.choices(known, k=choose.randint(3, 9))) for _ in range(count)]

    known = letters("etaoinshrdlu", 3000)
    prose = choose.choices(known, [1 / (k + 8) for k in range(3000)], k=2000)
    refrain = [w for k in range(0, 2000, 50) for w in [*prose[k : k + 50], *prose[:40]]]
    assert compression_rules.judge(" ".join(prose), packer)[kept]
    for words in (letters("0123456789abcdef", 2000), letters("".join(map(chr, range(33, 127))), 2000), refrain):
        row = compression_rules.judge(" ".join(words), packer)
        assert not row[5] and not row[kept]


def test_leaks_in_a_long_text_of_one_letter_take_bounded_memory():
    items = benchmark_leaks.Items.of([7], ["a" * 300])
    tracemalloc.start()
    found = benchmark_leaks.find_leaks(items, ["a" * 60_000])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert list(found[0]) == [7] and peak < 600_000_000


def test_layers_add_up_to_the_weighted_similarity():
    texts = ["a b c d e f g a b c d e f g a b c d e x", "a b c d e f g a b c d e f y", "q"]
    frequency = np.arange(1 << weighted_sampling.COUNTER_BITS) % 50
    found, repeats, offsets = weighted_sampling.shingles(texts)
    weight = weighted_sampling.weights(found, repeats, frequency)
    keys, added, sizes = weighted_sampling.layers(found, repeats, offsets, frequency)
    ends = np.append(0, np.cumsum(sizes))
    held = [dict(zip(keys[a:b].tolist(), added[a:b])) for a, b in zip(ends, ends[1:])]
    for k in range(3):
        for m in range(3):
            common = sum(held[k][x] for x in held[k].keys() & held[m].keys())
            want = common / (sum(held[k].values()) + sum(held[m].values()) - common)
            sides = [(found[offsets[x] : offsets[x + 1]], weight[offsets[x] : offsets[x + 1]]) for x in (k, m)]
            assert abs(weighted_sampling.similarity(*sides) - want) < 1e-9
