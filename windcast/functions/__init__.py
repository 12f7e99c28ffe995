"""Column functions: physics, angles, rounding, names and times.

Every function takes and returns ``Column`` objects, so it stays inside
whole-stage code generation and composes into any DataFrame plan.
"""
