"""Domain-agnostic DataFrame operators. All of them stay parallel when keys are skewed."""
