"""Gold-layer data marts: punctuality, operations, route network and enrolment."""
