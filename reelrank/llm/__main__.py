from reelrank.llm.cli import main

main()
