"""Command-line entry: ``python -m sightrank --detections ... --locations ... --output ... --top-x 5``."""

from sightrank.plans.top_pairs import main

if __name__ == "__main__":
    main()
