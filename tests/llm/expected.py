"""Plain single-machine versions of the corpus operators, for small inputs."""

import hashlib
import re
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def exact_duplicates(docs):
    groups = defaultdict(list)
    for i, text in docs:
        groups[(text or "").translate(LOWER)].append(i)
    return {i: (max(ids), len(ids), i == max(ids), digest(text)) for text, ids in groups.items() for i in ids}


def common_lines(docs, min_docs=10):
    lines = {i: (text or "").split("\n") for i, text in docs}
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    found = Counter(k for own in lines.values() for k in {key(x) for x in own} if k)
    common = {k for k, n in found.items() if n >= min_docs}
    return {i: (len(own), sum(key(x) in common for x in own), digest("\n".join(x for x in own if key(x) not in common))) for i, own in lines.items()}


def repeated_passages(docs, window=13):
    words = {i: WORD.findall(text or "") for i, text in docs}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k : k + window]), i)
    out = {}
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - window + 1) if first[tuple(own[k : k + window])] < i for j in range(window)}
        out[i] = (len(own), len(gone), digest(" ".join(w for k, w in enumerate(own) if k not in gone)))
    return out


def near_duplicates(docs, percent=85, size=5):
    sets = {}
    for i, text in docs:
        own = WORD.findall((text or "").translate(LOWER))
        sets[i] = {tuple(own[k : k + size]) for k in range(max(1, len(own) - size + 1))} if own else set()
    holders, shared, root = defaultdict(list), Counter(), {i: i for i in sets}
    for i in sorted(sets):
        for s in sets[i]:
            shared.update((j, i) for j in holders[s])
            holders[s].append(i)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for (a, b), n in shared.items():
        if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def passes_luhn(digits):
    turned = [int(c) for c in reversed(digits)]
    return sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(turned)) % 10 == 0


def personal_data(text):
    """Spans of the base kinds, as kind:start:end."""
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return [f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, valid) in kinds.items() for m in re.finditer(pattern, text) if valid(m.group())]
