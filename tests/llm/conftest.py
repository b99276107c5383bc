"""Check that pickled tasks do not import the package, which local test workers have but cluster workers may not."""

from __future__ import annotations

import pickletools

import pytest
from pyspark.serializers import CloudPickleSerializer


def imported_modules(pickled: bytes) -> set[str]:
    """Return the modules that unpickling would import."""
    stack, memo, modules = [None], [], set()
    for opcode, argument, _ in pickletools.genops(pickled):
        if opcode.name == "MEMOIZE":
            memo.append(stack[-1])
        elif opcode.name != "FRAME":
            if opcode.name == "STACK_GLOBAL":
                modules.add(stack[-2])
            stack.append(memo[argument] if opcode.name.endswith("BINGET") else argument)
    return modules


@pytest.fixture(autouse=True)
def tasks_carry_their_own_code(monkeypatch):
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer: CloudPickleSerializer, task: object) -> bytes:
        pickled = original_dumps(serializer, task)
        assert not [
            module
            for module in imported_modules(pickled)
            if module.startswith("cartload")
        ]
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)
