"""Column expressions: pure, JVM-side helpers that compose inside select."""

from paddock.functions.columns import *
