"""Writers for report text files and a file-backed keyed-store client."""
