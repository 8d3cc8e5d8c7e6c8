"""Dashboard measures and analyses, computed from Silver tables."""
