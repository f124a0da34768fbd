"""Linear-time byte-pair encoding of a single word, using longest matches and backtracking.

A token sequence is the encoding of its text if and only if every pair of adjacent tokens is the
encoding of that pair's text (van Antwerpen and Neubeck, "So many tokens, so little time", 2024).
The encoder therefore picks the longest token compatible with the previous one, and backtracks if
there is none. Each prefix has a unique encoding, so a position that failed is never revisited.
"""

from collections.abc import Mapping, Sequence

import ahocorasick

# Maximum size of the pair compatibility cache; each entry takes about 80 bytes.
MAX_CACHED_PAIRS = 600_000

# End-of-word marker in the matcher. Safe to use because byte-level alphabets contain no space.
_WORD_END = " "


class PairCompatibility(dict):
    """Cache of whether two tokens can be adjacent, keyed by `left * size + right`.

    Tokens are indexed with the alphabet first, followed by merged tokens in merge order. The full
    table would have billions of entries, so each one is computed lazily on first lookup.
    """

    def __init__(self, alphabet_size: int, parts: Sequence[tuple[int, int]]) -> None:
        self.letters = alphabet_size
        self.size = alphabet_size + len(parts)
        self.left_part = [*range(alphabet_size), *(left for left, _ in parts)]
        self.right_part = [*range(alphabet_size), *(right for _, right in parts)]
        self.merged = {
            a * self.size + b: token
            for token, (a, b) in enumerate(parts, alphabet_size)
        }

    def __missing__(self, pair_key: int) -> bool:
        if len(self) >= MAX_CACHED_PAIRS:
            self.clear()
        self[pair_key] = is_compatible = self.stay_apart(
            *divmod(pair_key, self.size), self.size
        )
        return is_compatible

    def stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Return whether no merge ranked before `rank_limit` crosses the two tokens' boundary.

        A merge's rank is the index of the token it creates. Merges at the boundary are undone in
        reverse order. At each step, the two adjacent tokens must not have a merge of their own that
        would have been applied before the one just undone.
        """
        while self.merged.get(left * self.size + right, rank_limit) >= rank_limit:
            if left < self.letters and right < self.letters:
                return True
            if left > right:
                rank_limit, left = left, self.right_part[left]
            else:
                # On a tie, the leftmost merge is applied first.
                rank_limit = right + 1
                right = self.left_part[right]
        return False


class BacktrackingEncoder:
    """BPE encoder for words already mapped to the vocabulary's byte-level alphabet."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        word_end: str = "",
    ) -> None:
        self.word_end = _WORD_END if word_end else ""
        alphabet = [
            token for token in vocabulary if len(token.removesuffix(word_end)) == 1
        ]
        indices = {token: index for index, token in enumerate(alphabet)}
        patterns = [
            token if len(token) == 1 else token[0] + _WORD_END for token in alphabet
        ]
        parts = []
        for left, right in merges:
            if left + right in indices or left not in indices or right not in indices:
                raise ValueError(
                    f"Merge {left!r} + {right!r} must make a new token of known ones."
                )
            parts.append((indices[left], indices[right]))
            patterns.append(patterns[indices[left]] + patterns[indices[right]])
            indices[left + right] = len(indices)
        self.ids = [vocabulary[token] for token in indices]
        self.lengths = list(map(len, patterns))
        self.compatible = PairCompatibility(len(alphabet), parts)

        # A token whose own text encodes differently is unreachable and must not be matched.
        reachable = [True] * len(alphabet)
        for token, (left, right) in enumerate(parts, len(alphabet)):
            is_compatible = self.compatible.stay_apart(left, right, token)
            reachable.append(reachable[left] and reachable[right] and is_compatible)
        tokens = {
            pattern: token for token, pattern in enumerate(patterns) if reachable[token]
        }

        def find_longest_prefix(pattern: str) -> int | None:
            prefixes = (pattern[:length] for length in range(len(pattern) - 1, 0, -1))
            return next(
                (tokens[prefix] for prefix in prefixes if prefix in tokens), None
            )

        self.next_shorter = list(map(find_longest_prefix, patterns))
        # Aho-Corasick reports matches by end position, so match in reverse to get start positions.
        self.matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern, token in tokens.items():
            self.matcher.add_word(pattern[::-1], token)
        self.matcher.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Return the token ids that applying the merges in order would produce."""
        lengths = self.lengths
        compatible = self.compatible
        size = self.compatible.size
        reversed_word = self.word_end + word[::-1]
        # Positions count down to -1. The matcher reports the longest match first at each position.
        longest_matches = dict(reversed(list(self.matcher.iter(reversed_word))))
        tokens, failed_positions = [], set()
        position = len(reversed_word) - 1
        token = longest_matches.get(position)
        while position >= 0:
            if token is None:
                failed_positions.add(position)
                last_token = tokens.pop()
                position += lengths[last_token]
                token = self.next_shorter[last_token]
            elif (
                next_position := position - lengths[token]
            ) not in failed_positions and (
                not tokens or compatible[tokens[-1] * size + token]
            ):
                tokens.append(token)
                position = next_position
                token = longest_matches.get(position)
            else:
                token = self.next_shorter[token]
        return [self.ids[token] for token in tokens]
