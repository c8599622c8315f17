"""Column-level building blocks: field cutting, dates, numbers and Unicode text."""
