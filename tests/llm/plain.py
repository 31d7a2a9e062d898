"""Slow, plain versions of the corpus operators, for comparison on small tables."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from bisect import bisect
from collections import Counter
from itertools import accumulate

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(text) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def archives(pages):
    """page_id -> payload bytes, digest, record type and what it refers to."""
    payloads = [(i, (html or "").encode()) for i, _, html in pages]
    last = {}
    for i, p in payloads:
        last[p] = max(last.get(p, i), i)
    return {i: (len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(),
                "response" if last[p] == i else "revisit", None if last[p] == i else last[p]) for i, p in payloads}


def near_duplicates(docs, words=5, percent=75):
    sets = {}
    for i, text in docs:
        found = WORD.findall(lower(text))
        n = min(words, len(found))
        sets[i] = {tuple(found[k:k + n]) for k in range(len(found) - n + 1)} if n else set()
    part = {i: i for i in sets}

    def top(i):
        while part[i] != i:
            i = part[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = top(a), top(b)
                part[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), top(i), top(i) == i) for i in ids}


def text_counts(text):
    found = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    places = {}
    for i in range(len(found) - 2):
        places.setdefault(tuple(found[i:i + 3]), []).append(i)
    repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(3)}
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def quality(docs, max_rate=0.9):
    """doc_id -> whether its own text fails, and whether it is kept, from (doc_id, text, source)."""
    counts = {i: text_counts(t) for i, t, _ in docs}
    rules = [lambda c, s: c[0] < 50 * s, lambda c, s: 100 * c[4] * s > 50 * c[0], lambda c, s: c[2] * s > c[0]]
    hosts, strict, rejected = {}, {}, set()
    for i, _, source in docs:
        hosts.setdefault(source, []).append(counts[i])
    for k, rule in enumerate(rules):
        failures = {h: sum(rule(c, 1) for c in found) for h, found in hosts.items()}
        rates = [failures[h] / len(found) for h, found in hosts.items()]
        usual = sum(rates) / len(rates)
        spread = usual * (1 - usual)
        var = sum((r - usual) ** 2 for r in rates) / len(rates) - spread * sum(1 / len(f) for f in hosts.values()) / len(hosts)
        strength = max(1, min(1e6, spread / var - 1)) if var > 0 else 1e6
        for h, found in hosts.items():
            rate = (failures[h] + usual * strength) / (len(found) + strength)
            strict[h, k] = 1 + max(0, (rate - usual) / (1 - usual)) if usual < 1 else 1
            if rate > max_rate:
                rejected.add(h)
    out = {}
    for i, _, source in docs:
        failed = rules[0](counts[i], 1) or rules[1](counts[i], 1)
        out[i] = failed, not (failed or source in rejected or any(r(counts[i], strict[source, k]) for k, r in enumerate(rules)))
    return out


def url_rule(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = lower(re.match(r"[^/?#]*", rest)[0])
        path = re.match(r"[^?#]*", rest[len(host):])[0]
    fit = []
    for rule, verdict in rules:
        of, slash, below = rule.partition("/")
        if (host == of or host.endswith("." + of)) and path.startswith(slash + below):
            fit.append((len(rule), rule, verdict))
    return (host, path, *(max(fit)[1:] if fit else (None, "allow")))


def repeated_bytes(docs, length=50):
    """doc_id -> bytes, removed bytes, removed runs and the hash of what is left."""
    first, out = {}, {}
    for i, text in sorted(docs):
        data = (text or "").encode()
        for k in range(len(data) - length + 1):
            first.setdefault(data[k:k + length], i)
    for i, text in docs:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            if first[data[k:k + length]] < i:
                gone[k:k + length] = b"\1" * length
        runs = len(re.findall(b"\1+", gone))
        out[i] = (len(data), sum(gone), runs, sha(bytes(b for b, g in zip(data, gone) if not g)))
    return out


def _luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(reversed(digits)):
        x = int(d) * (1 + k % 2)
        total += x - 9 if x > 9 else x
    return total % 10 == 0


def personal_data(text):
    """All exact spans as (start, kind number, end)."""
    text, out = text or "", []
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    for k, (pattern, good) in enumerate(kinds):
        out += [(m.start(), k, m.end()) for m in re.finditer(pattern, text) if good(m[0])]
    return sorted(out)


def leaks(docs, items, window=10):
    windows = {}
    for item, text in items:
        found = ALPHANUMERIC.findall(lower(text))
        n = min(window, len(found))
        for k in range(len(found) - n + 1 if n else 0):
            windows.setdefault(tuple(found[k:k + n]), set()).add(str(item))
    lengths = {len(w) for w in windows}
    out = {}
    for i, text in docs:
        found, hit, named = ALPHANUMERIC.findall(lower(text)), set(), set()
        for n in lengths:
            for k in range(len(found) - n + 1):
                if (ids := windows.get(tuple(found[k:k + n]))):
                    hit.update(range(k, k + n))
                    named |= ids
        out[i] = (len(found), len(hit), len(named), sha(",".join(sorted(named))), bool(hit))
    return out


def merkle_tree(nodes: list[str], fanout: int):
    """The root over digests, and for each of them the digests it is hashed with, bottom up."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, k in enumerate(at):
            first = k - k % fanout
            proofs[leaf] += [x for j, x in enumerate(nodes[first:first + fanout], first) if j != k]
        nodes = [sha("".join(nodes[k:k + fanout])) for k in range(0, len(nodes), fanout)]
        at = [k // fanout for k in at]
    return nodes[0], proofs


def merkle_proofs(leaves: dict, fanout: int = 8) -> set:
    """(group, id, root of the group, root of all, proof as text) from group -> id -> digest."""
    groups = sorted(leaves, key=lambda g: (g is not None, (g or "").encode()))
    trees = [merkle_tree([leaves[g][i] for i in sorted(leaves[g])], fanout) for g in groups]
    root, upper = merkle_tree([t[0] for t in trees], fanout)
    return {(g, i, tree[0], root, "".join(proof + over)) for g, tree, over in zip(groups, trees, upper)
            for i, proof in zip(sorted(leaves[g]), tree[1])}


def dataset_proofs(docs) -> set:
    """A changed text gives another root; which one is left to the fold, tested by itself."""
    digest = lambda row: sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))
    leaves, changed = {}, {}
    for i, source, lang, n_chars, text in docs:
        leaves.setdefault(lang, {})[i] = digest((i, source, lang, n_chars, text))
        if zlib.crc32(str(i).encode()) % 3 == 0 and text is not None:
            changed.setdefault(lang, {})[i] = digest((i, source, lang, n_chars, lower(text)))
    out = set()
    for g, i, subroot, root, proof in merkle_proofs(leaves):
        now = changed.get(g, {}).get(i, leaves[g][i])
        folded = root if now == leaves[g][i] else next(
            r for h, j, _, r, _ in merkle_proofs(leaves | {g: leaves[g] | {i: now}}) if (h, j) == (g, i))
        out.add((i, leaves[g][i], subroot, root, sha(proof), folded, folded == root))
    return out


def alignments(texts: dict, folder: str) -> dict:
    """id -> numbers of tokens, groups as text, links, straight from the definitions."""
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    table = list(range(33, 127)) + list(range(161, 173)) + list(range(174, 256))
    letters = {chr(x): x for x in table} | {chr(256 + n): x for n, x in enumerate(x for x in range(256) if x not in table)}
    out = {}
    for i, text in texts.items():
        out[i] = 0, 0, "", []
        if not text:
            continue
        a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        a_bytes = [bytes(letters[c] for c in a.id_to_token(t)) for t in a_ids]
        b_bytes = [bytes([int(b.id_to_piece(t)[3:5], 16)]) if b.is_byte(t) else b.id_to_piece(t).replace("▁", " ").encode()
                   for t in b_ids]
        if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            continue
        ends_a, ends_b = (list(accumulate(map(len, x))) for x in (a_bytes, b_bytes))
        groups, links, i_a, i_b = [], [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            to_a, to_b = bisect(ends_a, end), bisect(ends_b, end)
            groups.append("|".join(",".join(map(str, x)) for x in (a_ids[i_a:to_a], b_ids[i_b:to_b])))
            links.append((a_ids[to_a - 1], b_ids[to_b - 1]))
            i_a, i_b = to_a, to_b
        out[i] = len(a_ids), len(b_ids), ";".join(groups), links
    return out


def alignment_counts(found: dict) -> dict:
    counts = Counter(link for *_, links in found.values() for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return {i: (n_a, n_b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
                sha(groups) if n_a else "") for i, (n_a, n_b, groups, links) in found.items()}
