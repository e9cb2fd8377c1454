"""A byte-pair vocabulary compiled to a deterministic transducer.

Merging pairs in order of rank gives every text one sequence of tokens, and every beginning of
the text the same tokens but for its end. So a text can be read once from left to right: after
each symbol, exactly one token ends there that fits the token before it. What can still happen
depends only on the tokens that may be open, which make up the transducer's state. States and
moves are worked out when they are first needed; every move carries the token that ends with the
symbol and the change in the number of tokens.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

#: States and fitting pairs kept before their tables are begun anew.
MOST_STATES = 150_000
MOST_PAIRS = 400_000
#: Symbols whose way back is kept, at least.
WINDOW = 64
UNKNOWN = -1


class MergeTransducer:
    """``vocabulary``: (token, its last merge as two tokens, or None for a single symbol), in order of rank.

    ``any_pair``: two tokens merge whenever the vocabulary has what they make together;
    otherwise only the listed merges count.
    """

    def __init__(self, vocabulary: Iterable[tuple[Sequence, tuple | None]], any_pair: bool):
        self.any_pair = any_pair
        self.tokens, self.parts, self.pairs = [], [], {}
        number: dict = {}
        for token, merge in vocabulary:
            number[token] = len(self.tokens)
            self.tokens.append(token)
            self.parts.append(None if merge is None else (number[merge[0]], number[merge[1]]))
            if merge is not None:
                self.pairs[self.parts[-1]] = number[token]
        self.number = number if any_pair else {}
        self.lengths = [len(t) for t in self.tokens]
        self.tree: list[dict] = [{}]  # what may follow the beginning of a token
        self.ends = [UNKNOWN]  # the token that is complete there
        for i, token in enumerate(self.tokens):
            at = 0
            for symbol in token:
                if symbol not in self.tree[at]:
                    self.tree[at][symbol] = len(self.tree)
                    self.tree.append({})
                    self.ends.append(UNKNOWN)
                at = self.tree[at][symbol]
            self.ends[at] = i
        self.fitting: dict = {}
        self.before: Sequence = ()
        self.trail: list[tuple[int, list]] = []
        self._begin()

    def _begin(self) -> None:
        self.states = [((0, UNKNOWN, 0),)]
        self.known = {self.states[0]: 0}
        self.moves: list[dict] = [{}]

    def _joined(self, a: int, b: int) -> int | None:
        if self.any_pair:
            return self.number.get(self.tokens[a] + self.tokens[b])
        return self.pairs.get((a, b))

    def fits(self, a: int, b: int) -> bool:
        """Whether ``b`` can follow ``a``: no merge across their border comes before their own.

        Undoes the merges that made ``a`` and ``b``, latest first. Of equal merges, the left one
        comes first.
        """
        if (a, b) in self.fitting:
            return self.fitting[a, b]
        x, y, before = a, b, len(self.tokens)
        while True:
            across = self._joined(x, y)
            if across is not None and across < before:
                good = False
                break
            if self.parts[x] is None and self.parts[y] is None:
                good = True
                break
            if self.parts[y] is None or self.parts[x] is not None and x > y:
                before, x = x, self.parts[x][1]
            else:
                before, y = y + 1, self.parts[y][0]
        if len(self.fitting) >= MOST_PAIRS:
            self.fitting.clear()
        self.fitting[a, b] = good
        return good

    def _move(self, state: int, symbol) -> tuple[int, int, int]:
        """(next state, token that ends with ``symbol``, change in the number of tokens)."""
        token, gain, still = UNKNOWN, 1, []
        for at, previous, since in self.states[state]:
            after = self.tree[at].get(symbol)
            if after is None:
                continue
            end = self.ends[after]
            if token == UNKNOWN and end != UNKNOWN and (previous == UNKNOWN or self.fits(previous, end)):
                token, gain = end, 1 - since
            if self.tree[after]:
                still.append((after, previous, since))
        target = (*((at, previous, since + gain) for at, previous, since in still), (0, token, 0))
        if token == UNKNOWN:  # a symbol without a token joins nothing on either side
            target = self.states[0]
        number = self.known.setdefault(target, len(self.states))
        if number == len(self.states):
            self.states.append(target)
            self.moves.append({})
        move = self.moves[state][symbol] = (number, token, gain)
        return move

    def count(self, text: Sequence) -> int:
        """The number of tokens of ``text``."""
        if len(self.states) > MOST_STATES:
            self._begin()
        state = total = 0
        for symbol in text:
            move = self.moves[state].get(symbol) or self._move(state, symbol)
            state = move[0]
            total += move[2]
        return total

    def encode(self, text: Sequence) -> list[int]:
        """The tokens of ``text`` by their place in the vocabulary, ``UNKNOWN`` for other symbols.

        The tokens that end at each place point back to one another. As soon as no token is open
        across a place, all ways on lead through it, and what lies before is settled; it is given
        out once ``WINDOW`` symbols have gathered. What the text begins with in common with the
        text before isn't read again, so texts are best encoded in order.
        """
        tree, ends, fitting, trail = self.tree, self.ends, self.fitting, self.trail
        shared = 0
        for a, b in zip(text, self.before):
            if a != b:
                break
            shared += 1
        shared = min(shared, len(trail))
        del trail[shared:]
        self.before = text
        out, last = [], [token for token, _ in trail]
        still = trail[-1][1] if trail else [(0, UNKNOWN)]
        for symbol in text[shared:]:
            token, going = UNKNOWN, []
            for at, previous in still:
                after = tree[at].get(symbol)
                if after is None:
                    continue
                if token == UNKNOWN:
                    end = ends[after]
                    if end != UNKNOWN:
                        fit = previous == UNKNOWN or fitting.get((previous, end))
                        if fit or fit is None and self.fits(previous, end):
                            token = end
                if tree[after]:
                    going.append((after, previous))
            last.append(token)
            if token == UNKNOWN:
                going = []
            settled = not going
            going.append((0, token))
            still = going
            if not out and len(last) <= WINDOW:
                trail.append((token, still))
            elif settled:
                self._settle(last, out)
        self._settle(last, out)
        return out

    def _settle(self, last: list[int], out: list[int]) -> None:
        at, found = len(last), []
        while at > 0:
            found.append(last[at - 1])
            at -= self.lengths[last[at - 1]] if last[at - 1] != UNKNOWN else 1
        out.extend(reversed(found))
        last.clear()
