"""DataFrame -> DataFrame operators over long tables; chain them with ``df.transform``."""
