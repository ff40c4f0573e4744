"""Probabilistic automata inferred from example strings by merging compatible states."""

from __future__ import annotations

import math


class Automaton:
    """A deterministic automaton with a probability for every step and for stopping.

    The examples form a prefix tree. Its states are visited outwards from the root;
    a state whose stopping and step frequencies agree with an accepted state's, here
    and in everything below, is merged into it. Agreement is a Hoeffding test at
    level ``alpha``.
    """

    def __init__(self, examples: list[str], alpha: float = 0.05):
        self.steps: list[dict[str, list[int]]] = [{}]  # symbol -> [target, count]
        self.stops = [0]
        self.slack = math.sqrt(0.5 * math.log(2 / alpha))
        for text in examples:
            self._insert(text)
        self._merge_states()
        self.symbols = len({s for step in self.steps for s in step}) + 1

    def _insert(self, text: str) -> None:
        state = 0
        for symbol in text:
            if symbol not in self.steps[state]:
                self.steps[state][symbol] = [len(self.steps), 0]
                self.steps.append({})
                self.stops.append(0)
            step = self.steps[state][symbol]
            step[1] += 1
            state = step[0]
        self.stops[state] += 1

    def _total(self, state: int) -> int:
        return self.stops[state] + sum(n for _, n in self.steps[state].values())

    def _compatible(self, a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            na, nb = self._total(a), self._total(b)
            if not na or not nb:
                continue
            bound = self.slack * (na ** -0.5 + nb ** -0.5)
            if abs(self.stops[a] / na - self.stops[b] / nb) > bound:
                return False
            for symbol in self.steps[a].keys() | self.steps[b].keys():
                x, y = self.steps[a].get(symbol, (0, 0)), self.steps[b].get(symbol, (0, 0))
                if abs(x[1] / na - y[1] / nb) > bound:
                    return False
                if x[1] and y[1]:
                    todo.append((x[0], y[0]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        todo = [(into, tree)]
        while todo:
            a, b = todo.pop()
            self.stops[a] += self.stops[b]
            for symbol, (target, count) in self.steps[b].items():
                if symbol in self.steps[a]:
                    self.steps[a][symbol][1] += count
                    todo.append((self.steps[a][symbol][0], target))
                else:
                    self.steps[a][symbol] = [target, count]

    def _merge_states(self) -> None:
        accepted = [0]
        while True:
            fringe = [(-step[1], state, symbol) for state in accepted
                      for symbol, step in self.steps[state].items() if step[0] not in accepted]
            if not fringe:
                return
            _, state, symbol = min(fringe)
            tree = self.steps[state][symbol][0]
            match = next((a for a in accepted if self._compatible(a, tree)), None)
            if match is None:
                accepted.append(tree)
            else:
                self.steps[state][symbol][0] = match
                self._fold(match, tree)

    def likelihood(self, text: str) -> float:
        """Mean log-probability of a symbol of ``text``, its end included.

        Steps never seen get a small share; after one, the walk goes on from the start.
        """
        state, total = 0, 0.0
        for symbol in text:
            target, seen = self.steps[state].get(symbol, (0, 0))
            total += math.log((seen + 0.1) / (self._total(state) + 0.1 * self.symbols))
            state = target
        total += math.log((self.stops[state] + 0.1) / (self._total(state) + 0.1 * self.symbols))
        return total / (len(text) + 1)
