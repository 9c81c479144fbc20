"""Brute-force reference implementations that compute the expected output of the corpus operators."""

import bisect
import hashlib
import itertools
import re
from collections import Counter, defaultdict
from urllib.parse import unquote
from fractions import Fraction

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import ascii_lower


def remove_boilerplate_lines(rows, min_sites):
    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            if line.strip(" \t\r") and site is not None:
                sites_by_line[line.strip(" \t\r")].add(site)
    for doc_id, text, _ in rows:
        lines = text.split("\n") if text else []
        kept_lines = [
            line
            for line in lines
            if len(sites_by_line[line.strip(" \t\r")]) < min_sites
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


def exact_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        groups[re.sub(r"[ \t-\r]+", " ", text or "")].append(doc_id)
    return Counter(
        (doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    )


def shingles(text, width):
    words = re.findall(r"[^ \t-\r]+", ascii_lower(text))
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def near_duplicate_groups(rows, width, threshold_pct):
    shingle_sets = [shingles(text, width) for _, text in rows]
    groups = [{idx} for idx in range(len(rows))]
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        if j not in groups[i] and a and 100 * len(a & b) >= threshold_pct * len(a | b):
            merged = groups[i] | groups[j]
            for idx in merged:
                groups[idx] = merged
    return Counter(
        (
            doc_id,
            len(shingle_set),
            min({rows[idx][0] for idx in group} - {None}, default=None),
        )
        for (doc_id, _), shingle_set, group in zip(rows, shingle_sets, groups)
    )


def tokenize_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def find_benchmark_hits(rows, items, window):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[words[start : start + window]].add(
                "" if item_id is None else str(item_id)
            )
    widths = set(map(len, ngram_index))
    for doc_id, text in set(rows):
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if item_ids := ngram_index.get(words[start : start + width]):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids
        yield doc_id, len(words), tuple(sorted(hit_positions)), tuple(
            sorted(matched_ids)
        )


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        idx = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(idx) if idx < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_sequences(rows, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def runs(words, min_words=6, min_repeats=4):
    repeated_runs = []
    for period in range(1, len(words) // min_repeats + 1):
        match_mask = "".join(
            "x" if a == b else " " for a, b in zip(words, words[period:])
        )
        for match in re.finditer("x+", match_mask):
            span = words[match.start() : match.end() + period]
            if len(span) >= max(min_words, min_repeats * period) and not any(
                span[shift:] == span[:-shift] for shift in range(1, period)
            ):
                repeated_runs.append((match.start(), len(span), period))
    return sorted(repeated_runs)


def remove_repeated_runs(words, repeated_runs):
    dropped = {
        pos
        for start, n, period in repeated_runs
        for pos in range(start + period, start + n)
    }
    return [word for pos, word in enumerate(words) if pos not in dropped]


def audit_repeated_runs(doc_id, words):
    repeated_runs = runs(words)
    top_run = min(
        repeated_runs,
        key=lambda run: (-Fraction(*run[1:]), run[0], run[2]),
        default=None,
    )
    summary = (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    texts = "".join("%d,%d,%d\n" % run for run in repeated_runs), " ".join(
        remove_repeated_runs(words, repeated_runs)
    )
    return (
        doc_id,
        len(repeated_runs),
        *summary,
        *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
    )


def alignments(texts, byte_level_file, sentencepiece_file):
    """Yield each text's alignment groups (pairs of token ID lists) and links (token ID pairs)."""
    byte_level = Tokenizer.from_file(byte_level_file)
    byte_level.encode_special_tokens = True
    sp_model = SentencePieceProcessor(model_file=sentencepiece_file)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    unprintable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(b): b for b in printable} | {
        chr(256 + n): b for n, b in enumerate(unprintable)
    }

    def decode_byte_level(token_id):
        return bytes(map(char_to_byte.get, byte_level.id_to_token(token_id)))

    def decode_piece(token_id):
        piece = sp_model.id_to_piece(token_id)
        is_byte = re.fullmatch("<0x..>", piece)
        return (
            bytes.fromhex(piece[3:5])
            if is_byte
            else piece.replace("\u2581", " ").encode()
        )

    for text in texts:
        a_ids = byte_level.encode(f" {text}", add_special_tokens=False).ids
        b_ids = sp_model.encode(text or "")
        token_bytes = list(map(decode_byte_level, a_ids)), list(
            map(decode_piece, b_ids)
        )
        groups, links = [], []
        if text and all(b"".join(side) == f" {text}".encode() for side in token_bytes):
            byte_to_token = (
                [n for n, token in enumerate(side) for _ in token]
                for side in token_bytes
            )
            prev = (-1, -1)
            for i, j in dict.fromkeys(zip(*byte_to_token)):
                if i != prev[0] and j != prev[1]:
                    groups.append(([], []))
                groups[-1][0].extend([a_ids[i]] * (i != prev[0]))
                groups[-1][1].extend([b_ids[j]] * (j != prev[1]))
                links.append((a_ids[i], b_ids[j]))
                prev = i, j
        yield groups, links


def score_alignments(rows, *tokenizer_files):
    aligned = list(alignments([text for _, text in rows], *tokenizer_files))
    counts = Counter(pair for _, links in aligned for pair in set(links))
    max_counts = {a: n for (a, _), n in reversed(counts.most_common())}
    for (doc_id, _), (groups, links) in zip(rows, aligned):
        sizes = (sum(len(group[side]) for group in groups) for side in (0, 1))
        n_best = sum(counts[pair] == max_counts[pair[0]] for pair in links)
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group) for group in groups
        )
        yield doc_id, *sizes, len(groups), len(links), n_best, sum(
            map(counts.get, links)
        ), serialized


def classify_url(url, rules, weights, soft_limit):
    """Return ``(host, path, rule, verdict, n_strict, n_soft, soft_weight)``; a None weight marks a strict term."""
    address = (url or "").partition("://")[2].split("?")[0].split("#")[0]
    host = address.split("/")[0]
    host, path = ascii_lower(host), address[len(host) :]
    text = f" {unquote(url or '').lower()} "
    hit_weights = [
        weight
        for term, weight in weights.items()
        if term in text
        and any(
            text.startswith(term, start)
            and not (text[start - 1].isalpha() or text[start + len(term)].isalpha())
            for start in range(1, len(text) - len(term))
        )
    ]
    soft_weights = [weight for weight in hit_weights if weight is not None]
    counts = hit_weights.count(None), len(soft_weights), sum(soft_weights)
    matching_rules = [
        (len(rule.name), len(rule.host), rule.verdict, rule.name)
        for rule in rules
        if (host == rule.host or host.endswith(f".{rule.host}"))
        and path.startswith(rule.path)
    ]
    if matching_rules:
        *_, verdict, name = max(matching_rules)
        return host, path, name, verdict, *counts
    is_blocked = None in hit_weights or (
        len(soft_weights) > 1 and sum(soft_weights) >= soft_limit
    )
    return host, path, None, "block" if is_blocked else "allow", *counts
