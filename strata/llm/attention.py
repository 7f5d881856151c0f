"""One layer of causal self-attention over ids, trained and applied in numpy.

A position attends to itself and at most ``SPAN`` - 1 earlier positions of its document; the next id
is predicted from what it gathers and from the current id. Documents are read in windows of ``SPAN``
positions that overlap by half: the first half of a window is context only, so each id is scored exactly
once, with at least ``SPAN - STEP`` positions of context where the document has them.

The first ``HEAD`` ids are predicted directly, all others as their group and then as a member of it, so that
a prediction costs little however many ids there are. Groups double in size up to ``MOST_MEMBERS``. Ids
should be in order of falling frequency.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SPAN, STEP = 64, 32
WIDTH = 32
BATCH, POOL = 64, 2048
HEAD, MOST_MEMBERS = 64, 512
PART = 1 << 14
START = 0
SAFE = 60


def windows(ids: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of input ids and of the ids to predict (-1: none), and each window's document.

    Every document begins and ends with ``START``; positions before its beginning are -1.
    """
    n = np.diff(at) + 1
    count = -(-n // STEP)
    doc = np.repeat(np.arange(len(n)), count)
    first = (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)) * STEP
    place = first[:, None] + np.arange(STEP - SPAN, STEP + 1)
    known = np.append(ids, START).take(at[doc][:, None] + place - 1, mode="clip")
    # Only a document's first window reaches before its beginning, and only its last one to its end.
    edge = np.flatnonzero((first < SPAN) | (first + STEP >= n[doc]))
    place, end = place[edge], n[doc[edge]][:, None]
    inside = np.where((place == 0) | (place == end), START, known[edge])
    known[edge] = np.where((place < 0) | (place > end), -1, inside)
    return known[:, :-1], known[:, SPAN - STEP + 1 :], doc


class Attention:
    """Tables by id: what a position asks for, offers, passes on and adds itself; and what speaks for an id as the next one.

    Rows of ``out`` and ``bias`` are the ids of the head, the groups, and the members of the groups.
    """

    def __init__(self, n_ids: int, counts: np.ndarray | None = None, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        shape = lambda *x: rng.normal(0, 0.1, x).astype(np.float32)
        self.head, edges = min(HEAD, n_ids), [min(HEAD, n_ids)]
        while edges[-1] < n_ids:
            edges.append(min(n_ids, edges[-1] + min(edges[-1], MOST_MEMBERS)))
        self.edges = np.array(edges)
        groups = len(edges) - 1
        self.top = self.head + groups
        own = np.ones(n_ids) if counts is None else counts + 0.1
        bias = np.log(np.concatenate([own[: self.head], [own[a:b].sum() for a, b in zip(edges, edges[1:])], own[self.head :]]) / own.sum())
        self.weights = {name: shape(n_ids, WIDTH) for name in ("ask", "offer", "pass", "direct")}
        self.weights |= {"out": shape(n_ids + groups, WIDTH), "bias": bias.astype(np.float32), "distance": np.zeros(SPAN, dtype=np.float32)}
        self.back = np.arange(SPAN - STEP, SPAN)[:, None] - np.arange(SPAN)

    def _forward(self, known: np.ndarray) -> tuple[np.ndarray, ...]:
        """What the last ``STEP`` positions ask for and all offer and pass on, each one's share in what is heard, and the states.

        Shares are not yet divided by their sums, which come last. Positions before a document's beginning pass on nothing.
        """
        w, own = self.weights, np.maximum(known, 0)
        last = own[:, -STEP:]
        ask, offer = w["ask"].take(last, axis=0), w["offer"].take(own, axis=0)
        given = np.empty((*own.shape, WIDTH + 1), dtype=w["pass"].dtype)
        given[..., :-1], given[..., -1] = w["pass"].take(own, axis=0), 1
        given[known < 0] = 0
        # One row per position that is heard: this layout multiplies fastest.
        share, back = offer @ np.ascontiguousarray(ask.transpose(0, 2, 1)), self.back.T
        if max(share.max(), -share.min()) > SAFE:
            share = np.where((back < 0) | (known < 0)[:, :, None], np.float32(-1e9), share)
            share -= share.max(axis=1, keepdims=True)
        np.exp(share, out=share)
        share *= np.where(back >= 0, np.exp(w["distance"])[np.maximum(back, 0)], np.float32(0))
        share = share.transpose(0, 2, 1)
        heard = share @ given
        total = heard[..., -1:]
        return ask, offer, given[..., :-1], share, heard[..., :-1] / total + w["direct"].take(last, axis=0), total

    def _group(self, wanted: np.ndarray) -> np.ndarray:
        """The group of each wanted id; -1 for those of the head."""
        return np.searchsorted(self.edges, wanted, side="right") - 1

    def _members(self, wanted: np.ndarray, group: np.ndarray) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
        """For each group the positions whose wanted id is in it, the rows of ``out`` to choose from, and the right one."""
        order = np.argsort(group, kind="stable")
        first = np.searchsorted(group[order], np.arange(len(self.edges)))
        shift = self.top - self.head
        for g in np.flatnonzero(np.diff(first)):
            at = order[first[g] : first[g + 1]]
            yield at, slice(self.edges[g] + shift, self.edges[g + 1] + shift), wanted[at] - self.edges[g]

    def _choices(self, wanted: np.ndarray) -> Iterator[tuple[np.ndarray | slice, slice, np.ndarray]]:
        """The choices that lead to the wanted ids: one of the head or a group first, then one of the group's members."""
        group = self._group(wanted)
        yield slice(None), slice(0, self.top), np.where(group < 0, wanted, self.head + group)
        yield from self._members(wanted, group)

    def _scores(self, state: np.ndarray, rows: slice) -> np.ndarray:
        """What speaks for each of the rows, shifted so that its exponential can't leave the range of numbers."""
        score = state @ self.weights["out"][rows].T
        bias = self.weights["bias"][rows]
        score += bias - bias.max()
        if max(score.max(), -score.min()) > SAFE:
            score -= score.max(axis=1, keepdims=True)
        return score

    def _log(self, state: np.ndarray, rows: slice, right: np.ndarray) -> np.ndarray:
        """Log of the chance of the right one of the rows."""
        score = self._scores(state, rows)
        chosen = score[np.arange(len(right)), right]
        np.exp(score, out=score)
        return chosen - np.log(score @ np.ones(score.shape[1], dtype=np.float32))

    def log10(self, known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Per window the sum of log10 of the chance of each wanted id.

        Attention and the first choice run in batches that fit a processor's cache, the choices within groups over
        ``POOL`` windows, so that each group has many positions at once.
        """
        out = np.zeros(len(known))
        for i in range(0, len(known), POOL):
            want = wanted[i : i + POOL]
            asked = want >= 0
            ids = want[asked]
            group, states, log, done = self._group(ids), np.empty((len(ids), WIDTH), dtype=np.float32), np.empty(len(ids)), 0
            first = np.where(group < 0, ids, self.head + group)
            for j in range(0, len(want), BATCH):
                state = self._forward(known[i + j : i + min(j + BATCH, POOL)])[4].reshape(-1, WIDTH)
                state = state.take(np.flatnonzero(asked[j : j + BATCH]), axis=0)
                now = slice(done, done + len(state))
                states[now], log[now] = state, self._log(state, slice(0, self.top), first[now])
                done = now.stop
            for at, rows, right in self._members(ids, group):
                log[at] += self._log(states.take(at, axis=0), rows, right)
            out[i : i + POOL] = np.bincount(np.nonzero(asked)[0], log, len(want))
        return out / np.log(10)

    def _gradients(self, known: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        w, own, asked = self.weights, np.maximum(known, 0), wanted >= 0
        ask, offer, given, share, heard, total = self._forward(known)
        share = np.where((known < 0)[:, None, :], np.float32(0), share / total)
        state = heard[asked]
        state_error, out, bias = np.zeros_like(state), np.zeros_like(w["out"]), np.zeros_like(w["bias"])
        for at, rows, right in self._choices(wanted[asked]):
            error = np.exp(self._scores(state[at], rows))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(right)), right] -= 1
            error /= max(1, len(state))
            state_error[at] += error @ w["out"][rows]
            out[rows], bias[rows] = error.T @ state[at], error.sum(axis=0)
        heard_error = np.zeros_like(heard)
        heard_error[asked] = state_error
        share_error = heard_error @ given.transpose(0, 2, 1)
        share_error = share * (share_error - (share_error * share).sum(axis=2, keepdims=True))
        return {
            "ask": _by_id(own[:, -STEP:], share_error @ offer, len(w["ask"])),
            "offer": _by_id(own, share_error.transpose(0, 2, 1) @ ask, len(w["ask"])),
            "pass": _by_id(own, share.transpose(0, 2, 1) @ heard_error, len(w["ask"])),
            "direct": _by_id(own[:, -STEP:], heard_error, len(w["ask"])),
            "out": out,
            "bias": bias,
            "distance": np.bincount(np.maximum(self.back, 0).ravel(), (share_error.sum(axis=0) * (self.back >= 0)).ravel(), SPAN).astype(np.float32),
        }

    def train(self, known: np.ndarray, wanted: np.ndarray, steps: int = 500, batch: int = 96, rate: float = 0.01, seed: int = 0) -> None:
        """Fit to windows by Adam, in random order; none comes again before all others have come."""
        rng = np.random.default_rng(seed)
        order = np.concatenate([rng.permutation(len(known)) for _ in range(-(-steps * batch // len(known)))])
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            pick = order[(step - 1) * batch : step * batch]
            speed = rate * min(1, 2 * (1 - step / (steps + 1)))
            for k, g in self._gradients(known[pick], wanted[pick]).items():
                tables = [x.reshape(-1) for x in (self.weights[k], mean[k], square[k], g)]
                # In place and in parts that fit a processor's cache: the tables are far larger than what a step reads.
                for i in range(0, g.size, PART):
                    w, m, s, own = (x[i : i + PART] for x in tables)
                    m *= 0.9
                    m += 0.1 * own
                    s *= 0.99
                    s += 0.01 * own * own
                    w -= speed * m / (1 - 0.9**step) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)


def _by_id(ids: np.ndarray, x: np.ndarray, n_ids: int) -> np.ndarray:
    """Sums of the rows of ``x`` that belong to each id."""
    order = np.argsort(ids, axis=None, kind="stable")
    kind, first = np.unique(ids.ravel()[order], return_index=True)
    out = np.zeros((n_ids, x.shape[-1]), dtype=x.dtype)
    out[kind] = np.add.reduceat(x.reshape(-1, x.shape[-1])[order], first)
    return out
