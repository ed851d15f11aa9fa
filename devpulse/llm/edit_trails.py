"""Audit trails of edits that share their beginnings and compare in logarithmic time."""

from __future__ import annotations

#: Trails are hashed as base-256 numbers modulo this prime.
MODULUS = (1 << 61) - 1


class Trail:
    """A persistent text: its last piece, and links to the trails it grew from, 1, 2, 4, ... pieces back.

    Trails that are compared have as many pieces each, and at every step no possible piece is the beginning of another.
    So two trails are equal exactly when they are one object, and the first pieces that differ decide their order.
    """

    __slots__ = ("piece", "state", "digest", "back")

    def __init__(self, piece: str = "", parent: Trail | None = None, state: int = 0):
        self.piece = piece
        #: The state in which the last piece began.
        self.state = state
        self.back: list[Trail] = []
        self.digest = 0
        if parent is not None:
            code = piece.encode()
            self.digest = (parent.digest * pow(256, len(code), MODULUS) + int.from_bytes(code, "big")) % MODULUS
            node, k = parent, 0
            while node is not None:
                self.back.append(node)
                node = node.back[k] if k < len(node.back) else None
                k += 1

    def __lt__(self, other: Trail) -> bool:
        """Byte order of the whole texts, found by searching the end of their common beginning."""
        if self is other:
            return False
        a, b = self, other
        for k in range(len(a.back) - 1, -1, -1):
            if k < len(a.back) and a.back[k].digest != b.back[k].digest:
                a, b = a.back[k], b.back[k]
        if a.back[0] is not b.back[0]:
            # Different beginnings with one digest: compare piece by piece.
            a, b = self, other
            while a.back[0] is not b.back[0]:
                a, b = a.back[0], b.back[0]
        return a.piece < b.piece

    def pieces(self) -> list[tuple[int, str]]:
        """All pieces from the first to the last, each with the state it began in."""
        found, node = [], self
        while node.back:
            found.append((node.state, node.piece))
            node = node.back[0]
        return found[::-1]

    def text(self) -> str:
        return "".join(piece for _, piece in self.pieces())
