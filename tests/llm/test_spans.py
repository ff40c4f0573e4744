"""Personal data and secrets: the rules against their plain patterns, the models on made-up formats.

All addresses, numbers and credentials here are invented for the tests.
"""

from __future__ import annotations

import random
import re

from regimelens.llm import pii, secret_scan
from regimelens.llm.automata import Automaton
from regimelens.llm.spans import free_of, masked
from regimelens.llm.texts import training_sample


def plain_pii(text):
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(d) for d in re.findall("[0-9]", m[0])][::-1]
        if 16 <= len(digits) <= 19 and sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4)
                                           for i, d in enumerate(digits)) % 10 == 0:
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                    if 8 <= len(re.findall("[0-9]", m[0])) <= 15]


def plain_secrets(text):
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [("assign", *m.span()) for m in re.finditer(assign, text, re.ASCII | re.IGNORECASE) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found, key=lambda s: (s[1], ("assign", "access", "hex").index(s[0])))


def noise(rng, alphabet, parts, n):
    return "".join(rng.choice(parts) if rng.random() < 0.2 else rng.choice(alphabet) for _ in range(n))


def test_rules_match_plain_patterns():
    rng = random.Random(3)
    for _ in range(3000):
        text = noise(rng, "a1.@ +-(0é_%9", ["a.b@c.d", "1.2.3.4", "256.1.1.1", "4539578763621486", "+1 (555) 010-2233"], 40)
        assert pii.rule_spans(text) == plain_pii(text), text
        text = noise(rng, "aF0 =:\"'_ſK", ["token", "API_key", "Secret", "AKIAABCDEFGH0123", "0a" * 17, "=", "x1y2z3w4"], 25)
        assert secret_scan.rule_spans(text) == plain_secrets(text), text


def test_endless_runs_are_scanned_in_linear_time():
    for text in ("a" * 300_000 + "@", "1" * 300_000, "1." * 150_000, "@" * 300_000, "+1" * 150_000):
        pii.rule_spans(text)


def test_span_helpers():
    assert masked("call a@b.c or 1.2.3.4!", [("email", 5, 10), ("ip", 14, 21), ("ip", 14, 16)]) == "call [EMAIL] or [IP]!"
    assert free_of([("x", 0, 2), ("x", 3, 6), ("x", 9, 9)], [("y", 5, 8)]) == [("x", 0, 2), ("x", 9, 9)]


def test_boosted_trees_add_unusual_formats():
    rng = random.Random(1)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    texts = [f"mail {rng.choice('abcdef')}{i}@mail{i % 7}.example.org or order {digits(5)} {digits(3)}" for i in range(400)]
    model = pii.PersonalDataModel.fit(texts)
    assert model.spans(["write to josé@mail3.example.org now"]) == [([], [("email", 9, 31)])]
    assert model.spans(["order 12345 678", ""]) == [([], []), ([], [])]


def test_unlabelled_phone_numbers_are_added():
    rng = random.Random(4)
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    phone = lambda: f"{rng.randint(1, 9)} {digits(3)} {digits(3)} {digits(4)}"
    texts = [f"call {'+' * (i % 4 > 0)}{phone()} about order {digits(5)} {digits(3)} of 2024-05-{digits(2)}" for i in range(400)]
    model = pii.PersonalDataModel.fit(texts)
    assert model.spans(["call 1 555 010 2233 about order 12345 678 of 2024-05-17"]) == [([], [("phone", 5, 19)])]


def test_bare_keys_among_ordinary_tokens_are_added():
    rng = random.Random(5)
    key = lambda: "".join(rng.choice("ABCDEFGH01234567") for _ in range(28))
    word = lambda: "_".join("".join(rng.choice("klmnoprstuvw") for _ in range(6)) for _ in range(3)) + str(rng.randint(0, 99))
    texts = [f"token={key()} in {word()}" for _ in range(300)]
    for i in range(0, 300, 50):
        texts[i] += f" or {key()}"
    model = secret_scan.SecretModel.fit(texts)
    bare = [f"use {key()} here" for _ in range(1000)]
    assert sum(model.spans(t)[1] == [("assign", 4, 32)] for t in bare) >= 900
    assert not any(model.spans(f"use {word()} here")[1] for _ in range(100))


def test_rare_credentials_reach_the_sample(spark):
    docs = spark.range(20_000).selectExpr("id as doc_id", "if(id % 500 = 7, concat('AKIA', upper(md5(string(id)))), 'x') as text")
    assert len(training_sample(docs, "AKIA[A-Z0-9]{12}", 50)) == 40


def test_automaton_prefers_its_own_format():
    rng = random.Random(2)
    keys = ["AZ" + "".join(rng.choice("0A") for _ in range(12)) for _ in range(300)]
    grammar = Automaton(keys[:200])
    assert min(map(grammar.likelihood, keys[200:])) > max(map(grammar.likelihood, ["zzzzaazzaz", "0000000", "AZ", ""]))
    assert len(grammar.steps[0]) == 1


def test_tables(spark):
    rows = [(1, "me@x.org 1.2.3.4", 9), (1, "me@x.org 1.2.3.4", 9), (2, None, None), (None, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_email int")
    found = pii.personal_data(docs, pii.fit_model(docs)).collect()
    assert sorted((r.doc_id or 0, r.n_email, r.n_ip, r.spans) for r in found) == [
        (0, 0, 0, ""), (1, 1, 1, "email:0:8,ip:9:16"), (1, 1, 1, "email:0:8,ip:9:16"), (2, 0, 0, "")]
    found = secret_scan.secrets(docs, secret_scan.fit_model(docs)).collect()
    assert [(r.n_assign, r.spans) for r in found] == [(0, "")] * 4
    assert pii.personal_data(docs.limit(0), pii.fit_model(docs.limit(0))).count() == 0
