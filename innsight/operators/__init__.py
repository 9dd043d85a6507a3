"""DataFrame -> DataFrame operators. None triggers an action unless its docstring
says so; callers decide what to persist."""
